"""Streaming commands that run until stopped or, with ``--drain``, until all available messages are processed."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.cli.arguments import (
    Command,
    UsageError,
    add_connector,
    add_metrics,
    add_spec_topic,
    add_specs,
    argument,
    get_connector_store,
    load_specs,
    get_metric_topic,
    path,
    get_spec_topic,
)
from shiftmetrics.operators.rules import ThresholdRules
from shiftmetrics.schemas import THRESHOLD_RULE_SCHEMA
from shiftmetrics.stores.console import print_batch
from shiftmetrics.stores.table import validate_partitioned_layout
from shiftmetrics.stores.views import SpeedView
from shiftmetrics.streaming.alerts import AlertLog
from shiftmetrics.streaming.boards import LatestValueTable, NodeGroupTable
from shiftmetrics.streaming.runner import BatchHandler, Schedule
from shiftmetrics.streaming.sessions import NodeSessions
from shiftmetrics.streaming.speed import (
    KeyedSpeedView,
    start_refreshing_speed_view,
    start_speed_view,
)
from shiftmetrics.streaming.summaries import (
    LiveHourlyView,
    MemoryShare,
    SlidingGroupLoad,
)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Label samples as they arrive and append them to the speed view."""
    sinks = _build_speed_sinks(spark, args)
    start_speed_view(
        _read_metric_stream(spark, args),
        load_specs(spark, args),
        sinks,
        _build_schedule(args),
    ).awaitTermination()


def stream_keyed(spark: SparkSession, args: Namespace) -> None:
    """Upsert samples into a speed view, so that a resent sample overwrites the original."""
    view = KeyedSpeedView(spark, args.table)
    view.start(
        _read_metric_stream(spark, args), load_specs(spark, args), _build_schedule(args)
    ).awaitTermination()


def stream_refreshing(spark: SparkSession, args: Namespace) -> None:
    """Like stream, but reload groups and shifts while running."""
    sinks = _build_speed_sinks(spark, args)
    start_refreshing_speed_view(
        _read_metric_stream(spark, args),
        get_spec_topic(args),
        sinks,
        _build_schedule(args),
    ).awaitTermination()


def stream_hourly(spark: SparkSession, args: Namespace) -> None:
    """Update the hourly statistics as samples arrive."""
    view = LiveHourlyView(spark, args.table)
    view.start(
        _read_metric_stream(spark, args), load_specs(spark, args), _build_schedule(args)
    ).awaitTermination()


def stream_latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table with the latest value of each series."""
    table = LatestValueTable(spark, args.table)
    table.start(
        _read_metric_stream(spark, args), load_specs(spark, args), _build_schedule(args)
    ).awaitTermination()


def stream_group_load(spark: SparkSession, args: Namespace) -> None:
    """Compute each group's load over a one-hour sliding window."""
    table = SlidingGroupLoad(spark, args.table)
    table.start(
        _read_metric_stream(spark, args), load_specs(spark, args), _build_schedule(args)
    ).awaitTermination()


def stream_memory(spark: SparkSession, args: Namespace) -> None:
    """Compute the memory usage percentage from used and free memory samples."""
    MemoryShare(spark, args.table).start(
        _read_metric_stream(spark, args), _build_schedule(args)
    ).awaitTermination()


def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Track each node's periods of uninterrupted reporting."""
    NodeSessions(spark, args.table).start(
        _read_metric_stream(spark, args), _build_schedule(args)
    ).awaitTermination()


def stream_groups(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the current node groups."""
    spec_stream = get_spec_topic(args).stream(spark, from_start=True)
    NodeGroupTable(spark, args.table).start(
        spec_stream, _build_schedule(args)
    ).awaitTermination()


def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise and clear alerts."""
    rules = ThresholdRules(spark.read.schema(THRESHOLD_RULE_SCHEMA).parquet(args.rules))
    alerts = AlertLog(spark, args.table)
    metric_stream = _read_metric_stream(spark, args)
    specs = load_specs(spark, args)
    alerts.start(
        metric_stream,
        specs,
        rules,
        _build_schedule(args),
        range(args.partitions),
        args.max_wait,
    ).awaitTermination()


def _build_speed_sinks(spark: SparkSession, args: Namespace) -> list[BatchHandler]:
    sinks = []
    if args.view:
        validate_partitioned_layout(spark, args.view)
        sinks.append(SpeedView(spark, args.view).write_batch)
    if args.store_format:
        sinks.append(get_connector_store(args).write_batch)
    if args.console:
        sinks.append(print_batch)
    if not sinks:
        raise UsageError("give at least one of --view, --store-format and --console")
    return sinks


def _add_metric_stream_args(parser: ArgumentParser) -> None:
    add_metrics(parser)
    parser.add_argument(
        "--from-start",
        action="store_true",
        help="begin a new stream at the oldest message in Kafka",
    )


def _read_metric_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return get_metric_topic(args).stream(spark, from_start=args.from_start)


def _add_schedule_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="the stream's progress; reuse it to resume",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--drain",
        action="store_true",
        help="stop once all available messages are processed",
    )
    trigger_group.add_argument(
        "--interval", help='time between micro-batches, such as "30 seconds"'
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="for a new stream that keeps state in Spark",
    )


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.drain, args.interval, args.state_partitions)


_TABLE_SINK_ARGS = (
    path("--table", "the folder that the job maintains"),
    _add_schedule_args,
)
_SPEED_SINK_ARGS = (
    argument("--view", metavar="PATH", help="append to the Parquet speed view here"),
    add_connector,
    argument("--console", action="store_true", help="print every row in full"),
)
_ALERT_ARGS = (
    path("--rules", "the threshold rules"),
    argument(
        "--partitions",
        type=int,
        required=True,
        metavar="N",
        help="how many the metric topic has",
    ),
    argument(
        "--max-wait",
        type=int,
        metavar="SECONDS",
        help="don't wait for a partition that is further behind",
    ),
)

COMMANDS = (
    Command(
        stream,
        [_add_metric_stream_args, add_specs, *_SPEED_SINK_ARGS, _add_schedule_args],
    ),
    Command(stream_keyed, [_add_metric_stream_args, add_specs, *_TABLE_SINK_ARGS]),
    Command(
        stream_refreshing,
        [
            _add_metric_stream_args,
            add_spec_topic,
            *_SPEED_SINK_ARGS,
            _add_schedule_args,
        ],
    ),
    Command(stream_hourly, [_add_metric_stream_args, add_specs, *_TABLE_SINK_ARGS]),
    Command(stream_latest, [_add_metric_stream_args, add_specs, *_TABLE_SINK_ARGS]),
    Command(stream_group_load, [_add_metric_stream_args, add_specs, *_TABLE_SINK_ARGS]),
    Command(stream_memory, [_add_metric_stream_args, *_TABLE_SINK_ARGS]),
    Command(stream_sessions, [_add_metric_stream_args, *_TABLE_SINK_ARGS]),
    Command(stream_groups, [add_spec_topic, *_TABLE_SINK_ARGS]),
    Command(
        stream_alerts,
        [_add_metric_stream_args, add_specs, *_ALERT_ARGS, *_TABLE_SINK_ARGS],
    ),
)
