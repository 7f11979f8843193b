"""The ``Command`` type and the CLI arguments shared across commands."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics import files
from shiftmetrics.operators.labels import Specs
from shiftmetrics.plans.specs.shifts import load_calendar
from shiftmetrics.sources.topics import Topic, open_topic
from shiftmetrics.stores.connector import ConnectorStore
from shiftmetrics.stores.console import print_rows

log = logging.getLogger(__name__)

AddArguments = Callable[[ArgumentParser], object]

_TOPIC_HELP = "kafka://host:port/name, or the path of a Parquet dump"


class UsageError(Exception):
    """Raised when the arguments parse correctly but the command can't run with them."""


class Command(NamedTuple):
    """A CLI handler and its arguments. The handler's name and docstring become the command's name and help text."""

    run: Callable[[SparkSession, Namespace], None]
    arguments: Sequence[AddArguments]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")


def argument(*names: str, **kwargs) -> AddArguments:
    """Return a callback that adds one argument. Takes the same parameters as ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def path(name: str, help_text: str) -> AddArguments:
    """Return a callback that adds a required path argument."""
    return argument(name, required=True, metavar="PATH", help=help_text)


def require_existing_path(spark: SparkSession, location: str) -> str:
    """Check that ``location`` exists and return it, so that a mistyped path isn't read as an empty table."""
    if not files.exists(spark, location):
        raise UsageError(f"nothing is stored at {location}")
    return location


def add_key_value_option(parser: ArgumentParser, name: str, help_text: str) -> None:
    """Add a repeatable ``KEY=VALUE`` option."""
    parser.add_argument(
        name,
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=f"{help_text}; repeatable",
    )


def add_metrics(parser: ArgumentParser) -> None:
    """Add the arguments used by ``get_metric_topic``."""
    parser.add_argument(
        "--metrics",
        required=True,
        metavar="TOPIC",
        help=f"the metric lines: {_TOPIC_HELP}",
    )
    add_key_value_option(
        parser, "--metrics-option", "a reader option for the metric topic"
    )


def get_metric_topic(args: Namespace) -> Topic:
    """Return the metric topic specified by ``args``."""
    return _resolve_topic(args.metrics, args.metrics_option)


def add_metric_history(parser: ArgumentParser) -> None:
    """Add the arguments used by ``read_metric_history``."""
    add_metrics(parser)
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="skip what arrived earlier",
    )


def read_metric_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the metric messages for a batch command."""
    return get_metric_topic(args).read(spark, args.since)


def add_spec_topic(parser: ArgumentParser) -> None:
    """Add the arguments used by ``get_spec_topic``."""
    parser.add_argument(
        "--specs",
        required=True,
        metavar="TOPIC",
        help=f"node groups and shifts: {_TOPIC_HELP}",
    )
    add_key_value_option(parser, "--specs-option", "a reader option for the spec topic")


def get_spec_topic(args: Namespace) -> Topic:
    """Return the spec topic specified by ``args``."""
    return _resolve_topic(args.specs, args.specs_option)


def add_specs(parser: ArgumentParser) -> None:
    """Add the arguments used by ``load_specs``."""
    add_spec_topic(parser)
    parser.add_argument(
        "--no-wrap",
        action="store_true",
        help="end shifts at Sunday midnight, as older views did",
    )
    parser.add_argument(
        "--strict-shifts",
        action="store_true",
        help="stop on an invalid shift instead of warning",
    )


def load_specs(spark: SparkSession, args: Namespace) -> Specs:
    """The current groups and shifts, after reporting invalid shift records."""
    messages_df = get_spec_topic(args).read(spark)
    load_calendar(messages_df, strict=args.strict_shifts)
    specs = Specs.load(messages_df)
    return specs.without_wrap() if args.no_wrap else specs


def add_connector(parser: ArgumentParser) -> None:
    """Add the arguments used by ``get_connector_store``."""
    parser.add_argument(
        "--store-format",
        metavar="FORMAT",
        help="a store reached through this Spark data source",
    )
    add_key_value_option(parser, "--store-option", "an option for that data source")


def get_connector_store(args: Namespace) -> ConnectorStore:
    """Return the external store specified by ``args``."""
    return ConnectorStore(args.store_format, dict(args.store_option))


def add_output(parser: ArgumentParser) -> None:
    """Add the arguments used by ``deliver``."""
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result to this new Parquet folder, not the console",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=1000,
        metavar="ROWS",
        help="the most rows to print; 0 for all",
    )


def deliver(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` to Parquet or print it. Printing is limited by default, as ``df`` may be as large as the topic."""
    if args.output:
        df.write.parquet(args.output)
    elif args.show <= 0:
        print_rows(df)
    elif print_rows(df.limit(args.show)) == args.show:
        log.warning(
            "stopped after %d rows; --output or --show 0 gives the whole result",
            args.show,
        )


def _resolve_topic(location: str, options: list[tuple[str, str]]) -> Topic:
    try:
        return open_topic(location, dict(options))
    except ValueError as error:
        raise UsageError(error) from error


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value
