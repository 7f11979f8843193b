"""Cluster monitoring jobs. Times are UTC unless stated. Arguments can be read from a file given as @FILE."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shiftmetrics.cli import batch, named, serving, streams
from shiftmetrics.cli.arguments import Command, UsageError, add_key_value_option
from shiftmetrics.plans.specs.shifts import InvalidShiftError
from shiftmetrics.session import build_session
from shiftmetrics.stores.table import UnpartitionedFolderError

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS, *serving.COMMANDS, *named.COMMANDS)


def build_parser(
    program: str, description: str, commands: Sequence[Command]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog=program, description=description, fromfile_prefix_chars="@"
    )
    add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in commands:
        summary = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for add_arguments in command.arguments:
            add_arguments(subparser)
        subparser.set_defaults(run=command.run)
    return parser


def run_command(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    """Run one command, reusing ``spark`` if provided. Arguments are validated before a session is started."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shiftmetrics").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(dict(args.conf)), args)
    except (UsageError, InvalidShiftError, UnpartitionedFolderError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one of the monitoring commands."""
    run_command(build_parser("shiftmetrics", __doc__, COMMANDS), argv, spark)
