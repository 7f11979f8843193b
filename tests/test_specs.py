"""Test the shift calendar and current and point-in-time node group lookups."""

import random

import pytest

from shiftmetrics.functions.time_labels import SPANISH_WEEKDAYS
from shiftmetrics.operators.timeline import SpecTimeline
from shiftmetrics.plans.specs.shifts import (
    InvalidShiftError,
    find_rejected_fragments,
    load_calendar,
)
from shiftmetrics.schemas import UNASSIGNED
from tests.builders import (
    Message,
    at,
    make_df,
    make_node_record,
    make_shift_record,
    make_specs,
    topic,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def test_latest_record_determines_node_group(spark):
    specs = make_specs(
        spark,
        Message(make_node_record("moved", "new"), at(hours=2)),
        Message(make_node_record("moved", "old"), at(hours=1)),
        make_node_record("dropped", "web") + " " + make_node_record("dropped", None),
        '{"servidor_nombre": "both", "servidor_grupo": "db", '
        + make_shift_record("day", "lunes 6", "lunes 9")[1:],
    )
    nodes_df = make_df(spark, zip(["moved", "Moved", "dropped", "both"]), "nodo string")
    expected = [
        ("moved", "new"),
        ("Moved", UNASSIGNED),
        ("dropped", UNASSIGNED),
        ("both", "db"),
    ]
    assert_same_rows(specs.with_group(nodes_df), expected)
    assert specs.calendar.rows.count() == 3


@pytest.mark.parametrize("wrap", [True, False])
def test_active_shifts_match_range_predicate(spark, wrap):
    rng = random.Random(5)
    shift_bounds = [
        [(rng.randrange(7), rng.choice([0, 0, 6, 23, 24])) for _ in range(2)]
        for _ in range(40)
    ]
    shifts = [
        (f"shift{index % 30}", *bounds)
        for index, bounds in enumerate([*shift_bounds, [(6, 24), (0, 3)], [(2, 5)] * 2])
    ]
    records = [
        make_shift_record(
            name, *(f"{SPANISH_WEEKDAYS[day]} {hour}:30" for day, hour in bounds)
        )
        for name, *bounds in shifts
    ]
    specs = (
        make_specs(spark, *records)
        if wrap
        else make_specs(spark, *records).without_wrap()
    )

    expected = []
    for hour in range(168):
        active_shifts = set()
        for name, *bounds in shifts:
            start, end = (day * 24 + hour_of_day for day, hour_of_day in bounds)
            end += 168 * (end < start)
            if start <= hour < end or (wrap and start <= hour + 168 < end):
                active_shifts.add(name)
        expected += [(at(hours=hour), name) for name in active_shifts or [UNASSIGNED]]
    week_df = make_df(spark, [(at(hours=hour),) for hour in range(168)], "ts timestamp")
    assert_same_rows(specs.per_shift(week_df, at="ts"), expected)


def test_invalid_shifts_are_logged_or_raise_in_strict_mode(spark, caplog):
    messages_df = topic(
        spark,
        [
            make_shift_record("night", "domingo 22", "lunes 4"),
            make_shift_record("x", "festivo 1", "lunes 2"),
        ],
    )
    assert collect_sorted_rows(load_calendar(messages_df)) == [("night", 166, 4, 172)]
    assert "1 invalid shift records" in caplog.text
    with pytest.raises(
        InvalidShiftError, match="bad day at partition 0, offset 1, piece 1"
    ):
        load_calendar(messages_df, strict=True)


def test_malformed_fragment_does_not_affect_adjacent_fragments(spark):
    # Synthetic test data with intentionally malformed JSON.
    fragments = [
        make_node_record("a", "web"),
        '{"servidor_nombre": }',
        '{"other": {"nested": 1}}',
        '{"nombre": "x"}}',
        "{}",
    ]
    rejected_df = find_rejected_fragments(topic(spark, ["\n".join(fragments)])).select(
        "piece", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        (2, "json"),
        (3, "unknown"),
        (4, "json"),
        (5, "unknown"),
    ]


def test_as_of_group_lookup_matches_linear_search(spark, as_if_large):
    rng = random.Random(9)
    minutes = sorted([*rng.sample(range(500), 200), 9000, 90_000])
    updates = [
        (at(minutes=minute), rng.choice(["web", "db", None])) for minute in minutes
    ]
    timeline = SpecTimeline(
        topic(
            spark,
            [
                Message(make_node_record("restless", group), updated_at)
                for updated_at, group in updates
            ],
        )
    )

    lookup_times = [
        at(minutes=minute)
        for minute in (*range(-2, 502), 8999, 9000, 89_999, 90_000, 10**6)
    ]
    expected = [
        (
            "restless",
            ts,
            next(
                (group for updated_at, group in reversed(updates) if updated_at <= ts),
                None,
            ),
        )
        for ts in lookup_times
    ]
    expected.append(("unspecified", at(), None))
    lookup_keys_df = make_df(
        spark, [row[:2] for row in expected], "nodo string, ts timestamp"
    )
    assert_same_rows(timeline.with_group(lookup_keys_df, known_at="ts"), expected)
