"""Test metric line parsing. The corrupted lines are synthetic test data."""

import math
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from shiftmetrics.functions.clock import Period
from shiftmetrics.functions.indicators import COUNTERS, LOAD, indicator_matches
from shiftmetrics.operators.lines import parse_samples, get_rejected_lines
from shiftmetrics.sources.tables import DataFolder
from tests.builders import at, sample, topic
from tests.compare import assert_same_rows, collect_sorted_rows

FIELDS = ("ts", "nodo", "indicador", "valor")
CORRUPTION_TOKENS = (
    *" \t\n\r\f\v\x00\x1f\x7f\x85\xa0.+-eEdfxXp09,٣ñ",
    "",
    "  ",
    "0x",
    "nan",
    "Infinity",
    "e999",
)


def read_by_hand(line: str) -> tuple | str:
    """Parse a line in plain Python and return the sample, or the rejection reason if the line is invalid."""
    tokens = [token.decode() for token in line.encode().split()]
    if len(tokens) < 3:
        return "short" if tokens else "empty"
    path, value, seconds = tokens[:3]
    if path.startswith("."):
        return "node"
    is_nan = value.lower() == "nan"
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
    )
    if not (is_nan or (is_decimal and math.isfinite(float(value)))):
        return "value"
    if not re.fullmatch(r"[0-9]{1,10}(\.[0-9]+)?", seconds):
        return "time"
    node, dot, indicator = path.partition(".")
    ts = datetime(1970, 1, 1) + timedelta(seconds=int(seconds.partition(".")[0]))
    return ts, node, indicator if dot else path, None if is_nan else float(value)


def test_parses_line_into_fields(spark):
    lines = [
        "worker01.cpu-0.cpu-idle 99.5 1710972000\r\n",
        " worker01.cpu-0.cpu-idle\t+9.95e1  1710972000.9 more",
    ]
    expected = [(datetime(2024, 3, 20, 22), "worker01", "cpu-0.cpu-idle", 99.5)] * 2
    assert (
        collect_sorted_rows(parse_samples(topic(spark, lines)).select(*FIELDS))
        == expected
    )


def test_parsing_fuzzed_lines_matches_reference_parser(spark):
    rng, lines = random.Random(3), []
    for _ in range(40_000):
        line = rng.choice(
            [
                "a.b 1.5 1761300000",
                "n 0 1000000000\r\n",
                "a.b.c 0x1p3 1761300000\n",
                "x. -2e3 7",
            ]
        )
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(CORRUPTION_TOKENS)
                + line[position + rng.randrange(2) :]
            )
        lines.append(line)
    messages_df = topic(spark, lines)
    results = list(enumerate(map(read_by_hand, lines)))

    expected_samples = [
        (offset, *result) for offset, result in results if isinstance(result, tuple)
    ]
    expected_rejects = [
        (offset, result, lines[offset])
        for offset, result in results
        if isinstance(result, str)
    ]
    assert_same_rows(
        parse_samples(messages_df).select("msg_offset", *FIELDS), expected_samples
    )
    assert_same_rows(
        get_rejected_lines(messages_df).select("msg_offset", "reason", "line"),
        expected_rejects,
    )


def test_very_long_lines_are_not_truncated(spark):
    long_name = "i" * 1_000_000
    digits = "9" * 1_000_000
    messages_df = topic(
        spark, [f"a.{long_name}\t1 5", f"a.b {digits}x 5", " " * 1_000_000]
    )
    assert collect_sorted_rows(parse_samples(messages_df).select("indicador")) == [
        (long_name,)
    ]
    assert collect_sorted_rows(
        get_rejected_lines(messages_df).selectExpr("length(line)")
    ) == [(1_000_000,), (1_000_007,)]


@pytest.mark.parametrize("bad_line", [None, "a.b 1", "a.b 1e999 1761300000"])
def test_strict_parsing_reports_partition_and_offset_of_malformed_line(spark, bad_line):
    messages_df = topic(spark, [sample("a", 1, at(hours=1)), bad_line])
    with pytest.raises(PySparkException, match="partition 0, offset 1"):
        parse_samples(
            messages_df, period=Period(at(), at(days=1)), indicators=[LOAD], strict=True
        ).collect()


def test_filter_pushdown_matches_filtering_after_parsing(spark, awkward_folder):
    data = DataFolder(spark, awkward_folder)
    for period in (
        Period(at(days=4), at(days=5)),
        Period(datetime(1970, 1, 1), datetime(1970, 1, 2)),
    ):
        assert_same_rows(
            data.samples(period=period), data.samples().filter(period.contains("ts"))
        )
    for patterns in (COUNTERS, ["*"], ["50%_*\\y", ""]):
        assert_same_rows(
            data.samples(indicators=patterns),
            data.samples().filter(indicator_matches(*patterns)),
        )
