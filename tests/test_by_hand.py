"""Test reports on small inputs with manually calculated expected results."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from shiftmetrics.functions.clock import DAY
from shiftmetrics.functions.indicators import LOAD
from shiftmetrics.operators.lines import arrived_within, parse_samples
from shiftmetrics.plans.alerts.scorecards import score_rules, summarise_responses
from shiftmetrics.plans.batch.clocks import estimate_offsets, rebuild_hourly_rows
from shiftmetrics.plans.batch.nightly import run_nightly
from shiftmetrics.plans.series.cadence import find_cadences, series_cadence
from shiftmetrics.plans.series.shaping import smooth
from shiftmetrics.plans.serving.handover import run_handover, build_serving_view
from shiftmetrics.plans.serving.upkeep import compact_speed_rows, find_outages
from shiftmetrics.schemas import (
    INCIDENT_TICKET_SCHEMA,
    SERIES_KEY,
    SPEED_VIEW_SCHEMA,
    THRESHOLD_RULE_SCHEMA,
)
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.views import BatchView, SpeedView
from tests.builders import (
    READING_SCHEMA,
    at,
    make_df,
    make_node_record,
    sample,
    make_shift_record,
    make_specs,
    topic,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def make_tickets(spark, *periods):
    return make_df(
        spark,
        [(ticket_id, *period, None, None) for ticket_id, period in enumerate(periods)],
        INCIDENT_TICKET_SCHEMA,
    )


def test_ongoing_outage_is_reported(spark):
    hours_by_group = {"web": range(13), "db": (0, 1)}
    rows = [
        (at(hours=hour), None, group, "a", "i", 1.0)
        for group in hours_by_group
        for hour in hours_by_group[group]
    ]
    assert collect_sorted_rows(
        find_outages(make_df(spark, rows, SPEED_VIEW_SCHEMA))
    ) == [("db", at(hours=1), None, 11 * 3600)]


@pytest.mark.parametrize(("drop_repeats", "left"), [(False, 2), (True, 1)])
def test_compaction_deduplicates_only_when_enabled(spark, tmp_path, drop_repeats, left):
    speed_df = make_df(
        spark, [(at(), None, None, "a", "i", 1.0)] * 2, SPEED_VIEW_SCHEMA
    )
    assert (
        compact_speed_rows(speed_df, f"{tmp_path}/view", drop_repeats=drop_repeats)
        .rows()
        .count()
        == left
    )


def test_rule_scoring_uses_episodes_and_includes_open_tickets(spark):
    values = [9, 1, 9, 1, 1, 9, 9, 1]
    samples_df = parse_samples(
        topic(
            spark,
            [sample("a", value, at(hours=hour)) for hour, value in enumerate(values)],
        )
    )
    rules = [
        *(
            (min_breaches, LOAD, None, None, 5.0, min_breaches)
            for min_breaches in (1, 2, 3)
        ),
        (4, "other", None, None, 5.0, 1),
    ]
    tickets_df = make_tickets(spark, ("a", at(hours=5, minutes=10), None))
    assert_same_rows(
        score_rules(
            samples_df,
            make_specs(spark),
            make_df(spark, rules, THRESHOLD_RULE_SCHEMA),
            tickets_df,
        ),
        [
            (1, 8, 3, 2 / 3, 3, 1 / 3, "noisy"),
            (2, 8, 3, 2 / 3, 1, 1.0, "useful"),
            (3, 8, 3, 0.0, 0, None, "quiet"),
            (4, 0, 0, None, 0, None, "unused"),
        ],
    )


def test_incidents_merge_on_overlap_and_are_handed_over_at_shift_end(spark):
    periods = [
        ("whole-day", at(hours=8), at(hours=32)),
        ("twice", at(hours=10), at(hours=10, minutes=5)),
        ("twice", at(hours=10, minutes=50), at(hours=10, minutes=55)),
        ("just-in-time", at(hours=12), at(hours=13)),
        ("just-in-time", at(hours=12, minutes=30), at(hours=14)),
        ("open", at(hours=9), None),
        ("fresh", at(hours=31), None),
    ]
    shifts = [
        make_shift_record("day", f"{day} 06:00", f"{day} 14:00")
        for day in ("lunes", "martes")
    ]
    specs = make_specs(
        spark, *shifts, *(make_node_record(node, node) for node, _, _ in periods)
    )
    assert collect_sorted_rows(
        summarise_responses(make_tickets(spark, *periods), specs)
    ) == [
        ("day", "fresh", 1, 1, 1, 0, None, None),
        ("day", "just-in-time", 1, 2, 0, 0, 120.0, 120.0),
        ("day", "open", 1, 1, 1, 1, None, None),
        ("day", "twice", 2, 2, 0, 0, 5.0, 5.0),
        ("day", "whole-day", 1, 1, 0, 1, 1440.0, 1440.0),
    ]


def test_smoothing_does_not_overflow_on_extreme_doubles(spark):
    series = [(at(hours=23), 1.5e308), (at(hours=25), -1.5e308), (at(days=400), 2.0)]
    smoothed = (
        smooth(
            make_df(spark, [("a", "i", *reading) for reading in series], READING_SCHEMA)
        )
        .orderBy("ts")
        .collect()
    )
    assert [row.smoothed for row in smoothed] == pytest.approx(
        [1.5e308, -0.75e308, 2.0]
    )


def test_numeric_json_group_names_are_normalised(spark):
    records = [
        f'{{"servidor_nombre": "{number}", "servidor_grupo": {number}}}'
        for number in ("1.50", "1e3", "7")
    ]
    assert dict(collect_sorted_rows(make_specs(spark, *records).groups.rows)) == {
        "1.50": "1.5",
        "1e3": "1000.0",
        "7": "7",
    }


def test_clock_skew_correction_is_robust_to_late_sample(spark, tmp_path):
    messages = [
        sample("fast", 1, at(hours=5, minutes=minute), delay=-300)
        for minute in range(9)
    ]
    messages += [
        sample("fast", 1, at(hours=5, minutes=30), delay=9999),
        sample("rare", 1, at(hours=5), delay=-300),
    ]
    samples_df = parse_samples(topic(spark, messages))
    corrected_df = rebuild_hourly_rows(
        samples_df, estimate_offsets(samples_df), make_specs(spark), f"{tmp_path}/view"
    )
    assert collect_sorted_rows(
        corrected_df.select("nodo", "fecha", "count", "offset_seconds", "moved")
    ) == [
        ("fast", "2025-10-20T04:00", 5, 300, 5),
        ("fast", "2025-10-20T05:00", 5, 300, 0),
        ("rare", "2025-10-20T05:00", 1, 0, 0),
    ]


def test_samples_are_served_exactly_once_before_during_and_after_handover(
    spark, tmp_path
):
    messages_df = topic(
        spark,
        [sample("a", 1, at(hours=5))] * 2 + [sample("a", 4, at(hours=5), delay=10**5)],
    )
    specs, batch_view, speed_view = (
        make_specs(spark),
        BatchView(spark, f"{tmp_path}/batch"),
        SpeedView(spark, f"{tmp_path}/speed"),
    )
    speed_view.write_batch(
        specs.label(parse_samples(messages_df), "ts", None).withColumnRenamed(
            "ts", "fecha"
        ),
        "first",
    )

    def collect_served_rows() -> list[tuple]:
        return collect_sorted_rows(
            build_serving_view(batch_view, speed_view).select(
                "avg", "batch_count", "speed_count"
            )
        )

    assert collect_served_rows() == [(2.0, 0, 3)]
    run_nightly(messages_df.filter("msg_offset < 2"), specs, batch_view, at(hours=26))
    assert collect_served_rows() == [(2.0, 2, 1)]
    for attempt in range(2):
        speed_view = run_handover(
            messages_df,
            specs,
            batch_view,
            speed_view,
            at(hours=26),
            f"{tmp_path}/speed-{attempt}",
        )
        assert collect_served_rows() == [(2.0, 2, 1)] and speed_view.rows().count() == 1


def test_missing_sample_lowers_completeness_and_six_equal_gaps_start_new_period(spark):
    minutes = [0, 10, 20, 30, 40, 50, 60, 60, 80, 81, 82, 83, 84, 85, 86]
    start = at(hours=23, minutes=30)
    messages = [
        sample("a", "nan", at(hours=23, minutes=30 + minute), "i") for minute in minutes
    ]
    assert collect_sorted_rows(
        find_cadences(
            parse_samples(topic(spark, [*messages, sample("once", 1, start)]))
        )
    ) == [
        ("a", "i", start, at(hours=24, minutes=50), 600, 60, 7, 8, 7 / 8),
        (
            "a",
            "i",
            at(hours=24, minutes=50),
            at(hours=24, minutes=56),
            60,
            60,
            6,
            6,
            1.0,
        ),
    ]


def test_series_cadence_matches_sequential_reference(spark, any_folder):
    data = DataFolder(spark, any_folder)
    timestamps_by_series = defaultdict(set)
    expected = []
    samples_df = parse_samples(
        data.read("metric_messages").union(data.read("remote_messages"))
    )
    for *series_key, ts in collect_sorted_rows(
        samples_df.filter(arrived_within(30 * DAY)).select(*SERIES_KEY, "ts")
    ):
        timestamps_by_series[tuple(series_key)].add(ts)
    for series_key, timestamps in timestamps_by_series.items():
        gaps = [
            (int((end - start).total_seconds()), start, end)
            for start, end in pairwise(sorted(timestamps))
        ]
        if not gaps:
            continue
        modal_gap = min(
            Counter(gap for gap, _, _ in gaps).items(),
            key=lambda item: (-item[1], item[0]),
        )[0]
        runs = [list(run) for _, run in groupby(gaps, key=lambda gap: gap[0])]
        periods = [(next((run[0][0] for run in runs if len(run) >= 6), modal_gap), [])]
        for run in runs:
            if len(run) >= 6 and run[0][0] != periods[-1][0]:
                periods.append((run[0][0], []))
            periods[-1][1].extend(run)
        for interval, period_gaps in periods:
            expected_count = sum(
                max(1, int(gap / interval + 0.5)) for gap, _, _ in period_gaps
            )
            expected.append(
                (
                    *series_key,
                    period_gaps[0][1],
                    period_gaps[-1][2],
                    interval,
                    modal_gap,
                    len(period_gaps),
                    expected_count,
                    len(period_gaps) / expected_count,
                )
            )
    assert_same_rows(series_cadence(spark, any_folder), expected)
