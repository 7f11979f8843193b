"""Serving-layer commands that query stored data."""

from argparse import ArgumentTypeError, Namespace

from pyspark.sql import SparkSession

from shiftmetrics.cli.arguments import (
    Command,
    UsageError,
    add_connector,
    add_metric_history,
    add_output,
    argument,
    get_connector_store,
    deliver,
    require_existing_path,
    read_metric_history,
    path,
)
from shiftmetrics.functions.time_labels import (
    hour_label,
    parse_minute,
    register_sql_functions,
)
from shiftmetrics.learning.detection import build_node_hour_features, score_hours
from shiftmetrics.operators.lines import parse_samples
from shiftmetrics.plans.serving.lookups import format_lookup_summary
from shiftmetrics.plans.serving.sql_access import register_batch_view
from shiftmetrics.stores.console import print_rows
from shiftmetrics.stores.views import BatchView, SpeedView, filter_by_node_and_minute


def lookup_batch(spark: SparkSession, args: Namespace) -> None:
    """Show a node's hourly statistics for one hour."""
    print_rows(
        BatchView(spark, require_existing_path(spark, args.view)).lookup(
            args.node, args.hour
        )
    )


def lookup_speed(spark: SparkSession, args: Namespace) -> None:
    """Show a node's samples for one minute, with the time range searched and the sample count."""
    if bool(args.view) == bool(args.store_format):
        raise UsageError("give either --view or --store-format")
    if args.view:
        samples_df = SpeedView(spark, require_existing_path(spark, args.view)).lookup(
            args.node, args.minute
        )
    else:
        samples_df = filter_by_node_and_minute(
            get_connector_store(args).read(spark), args.node, args.minute
        )
    print(format_lookup_summary(args.minute, print_rows(samples_df)))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against the batch_view table, with the time conversion functions registered."""
    register_batch_view(spark, require_existing_path(spark, args.view), "batch_view")
    register_sql_functions(spark)
    deliver(spark.sql(args.statement), args)


def score_incidents(spark: SparkSession, args: Namespace) -> None:
    """Compute an incident score per node and hour using a model saved by incident_detection."""
    scored_df = score_hours(
        build_node_hour_features(parse_samples(read_metric_history(spark, args))),
        require_existing_path(spark, args.model),
    )
    deliver(scored_df.select("nodo", hour_label("hour").alias("fecha"), "score"), args)


def _validate_minute(text: str) -> str:
    try:
        parse_minute(text)
    except ValueError as error:
        raise ArgumentTypeError(error) from error
    return text


_NODE_ARG = argument("node", help="the node's exact name")
_MINUTE_ARG = argument("minute", type=_validate_minute, help="yyyy-MM-ddTHH:mm")
_BATCH_VIEW_ARG = path("--view", "the batch view")
_SPEED_VIEW_ARG = argument("--view", metavar="PATH", help="the Parquet speed view")

COMMANDS = (
    Command(
        lookup_batch,
        [_NODE_ARG, argument("hour", help="yyyy-MM-ddTHH:00"), _BATCH_VIEW_ARG],
    ),
    Command(lookup_speed, [_NODE_ARG, _MINUTE_ARG, _SPEED_VIEW_ARG, add_connector]),
    Command(sql, [argument("statement"), _BATCH_VIEW_ARG, add_output]),
    Command(
        score_incidents,
        [add_metric_history, path("--model", "the saved model"), add_output],
    ),
)
