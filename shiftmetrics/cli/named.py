"""CLI command for running any named query on a data directory."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from shiftmetrics.catalog import queries
from shiftmetrics.cli.arguments import (
    Command,
    UsageError,
    add_output,
    add_key_value_option,
    deliver,
    path,
)

# String parsers for query parameters, keyed by type annotation.
_TYPE_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Sequence[datetime]: lambda text: [
        datetime.fromisoformat(item) for item in text.split(",")
    ],
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder; 'run --help' lists them."""
    query = queries()[args.query]
    deliver(query(spark, args.data, **parse_query_parameters(query, args.set)), args)


def parse_query_parameters(query: Callable, pairs: Sequence[tuple[str, str]]) -> dict:
    """Parse ``name=value`` pairs into typed keyword arguments for ``query``."""
    params, kwargs = _get_query_parameters(query), {}
    for name, raw_value in pairs:
        if name not in params:
            raise UsageError(
                f"{query.__name__} has no parameter {name!r}; it has: {', '.join(params) or 'none'}"
            )
        try:
            kwargs[name] = _TYPE_PARSERS[params[name].annotation](raw_value)
        except (ValueError, KeyError) as error:
            raise UsageError(f"{raw_value!r} is not a valid {name}") from error
    return kwargs


def _get_query_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _add_query(parser: ArgumentParser) -> None:
    help_lines = []
    for name, query in queries().items():
        param_usage = "".join(
            f" [{parameter}]" for parameter in _get_query_parameters(query)
        )
        help_lines.append(
            f"  {name}{param_usage}\n      {inspect.getdoc(query).splitlines()[0]}"
        )
    parser.epilog = "\n".join(["queries, with their parameters:", *help_lines])
    parser.add_argument("query", choices=queries(), metavar="QUERY")
    add_key_value_option(parser, "--set", "a parameter of the query")


COMMANDS = (Command(run, [_add_query, path("--data", "the data folder"), add_output]),)
