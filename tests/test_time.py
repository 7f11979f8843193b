"""Test calendar arithmetic and time labels against Python's datetime module."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings, strategies

from shiftmetrics.functions import clock, time_labels
from shiftmetrics.plans.batch.nightly import get_last_closed_day, earliest_arrival
from tests.builders import make_df
from tests.compare import assert_same_rows


@settings(database=None, deadline=None)
@given(strategies.datetimes(datetime(1971, 1, 1), datetime(2200, 1, 1)))
def test_last_window_day_ends_at_latest_cutoff(run_time):
    start, end = clock.last_window_day(run_time)
    assert end - start == timedelta(days=1)
    assert end.time().isoformat() == "02:00:00"
    assert timedelta(0) <= clock.as_utc(run_time) - end < timedelta(days=1)


def test_timezone_aware_run_time_is_converted_to_local_time():
    run_time = datetime(2025, 7, 1, 0, 30, tzinfo=timezone.utc)
    assert get_last_closed_day(run_time).start.day == 29
    assert get_last_closed_day(run_time, "Europe/Madrid").start.day == 30


def test_earliest_arrival_precedes_first_occurrence_of_ambiguous_dst_hour():
    since = earliest_arrival(
        datetime(2025, 10, 27, 9, 30), "Europe/Madrid", timedelta(hours=1)
    )
    assert since == datetime(2025, 10, 25, 23, tzinfo=timezone.utc)


def test_calendar_columns_ignore_session_timezone(spark):
    rng = random.Random(1)
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=rng.randrange(-(10**8), 10**10))
        for _ in range(2000)
    ]
    timestamps += [
        datetime(2024, 3, 20, 1, 59, 59),
        datetime(2024, 3, 20, 2),
        datetime(2024, 2, 29, 23, 59, 59),
    ]
    actual_df = make_df(spark, zip(timestamps), "ts timestamp").select(
        clock.week_hour("ts"),
        clock.window_day("ts"),
        clock.window_day_end("ts"),
        time_labels.hour_label("ts"),
        time_labels.second_label("ts"),
    )
    expected = [
        (
            ts.weekday() * 24 + ts.hour,
            (ts - timedelta(hours=2)).date(),
            (ts + timedelta(hours=22)).replace(hour=2, minute=0, second=0),
            f"{ts:%Y-%m-%dT%H}:00",
            ts.isoformat(),
        )
        for ts in timestamps
    ]
    assert_same_rows(actual_df, expected)


def test_time_conversions_are_callable_from_sql(spark):
    time_labels.register_sql_functions(spark)
    time_labels.register_sql_functions(spark)
    expected_by_expr = {
        "hour_label(1710972061)": "2024-03-20T22:00",
        "clock_hour(1710972061)": "22:00:00",
        "clock_time(1710972061)": "22:01:01",
        "clock_time(NULL)": None,
        "hour_of_week(' MIÉRCOLES ', '22:01:01')": 70,
        "hour_of_week('domingo', '24:00')": 168,
        "hour_of_week('festivo', '08:00')": None,
        "hour_of_week('lunes', '25')": None,
    }
    assert list(spark.sql(f"SELECT {', '.join(expected_by_expr)}").first()) == list(
        expected_by_expr.values()
    )


@pytest.mark.parametrize(
    "text",
    ["", "2025-10-20", "2025-10-20T24:00", "2025-02-29T00:00", "2025-10-20T22:00\n"],
)
def test_parse_minute_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        time_labels.parse_minute(text)
