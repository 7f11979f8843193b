"""Test named queries on small datasets against hand-calculated results."""

from datetime import date, timedelta
from math import sqrt

import pytest

from shiftmetrics.catalog import queries
from shiftmetrics.functions.indicators import LOAD
from shiftmetrics.schemas import UNASSIGNED
from tests.builders import (
    MONDAY,
    Message,
    at,
    label,
    make_node_record,
    sample,
    make_shift_record,
    make_batch_row,
    make_topic_rows,
    write_data_folder,
)
from tests.compare import assert_same_rows

SUNDAY_NIGHT = make_shift_record("night", "domingo 22", "lunes 6")


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a named query on the given messages and tables and asserts its result."""

    def assert_query_result(
        query_name: str, expected: list[tuple], metrics=(), specs=(), **tables
    ) -> None:
        topics = {
            "metric_messages": make_topic_rows(metrics),
            "spec_messages": make_topic_rows(specs),
        }
        assert_same_rows(
            queries()[query_name](
                spark, write_data_folder(tmp_path, **topics, **tables)
            ),
            expected,
        )

    return assert_query_result


def hour(offset: float):
    return at(hours=offset)


def hourly(node: str, values, indicator: str = LOAD, since=MONDAY) -> list[Message]:
    return [
        sample(node, value, since + timedelta(hours=offset), indicator)
        for offset, value in enumerate(values)
    ]


def make_speed_row(node: str, ts, value: float, shift: str | None = None) -> tuple:
    return ts, shift, None, node, LOAD, value


def test_incident_context_uses_preceding_day_as_baseline(expect):
    periods = [
        ("a", hour(2), hour(4)),
        ("a", hour(4), hour(2)),
        (None, hour(2), hour(4)),
        ("a", hour(0), None),
    ]
    tickets = [
        (ticket_id, *period, None, None) for ticket_id, period in enumerate(periods)
    ]
    expected = [(0, LOAD, "a", 2, 15.0, 20.0, 2.0), (3, LOAD, "a", 5, 26.6, 99.0, None)]
    expect(
        "incident_context",
        expected,
        hourly("a", [1, 3, 10, 20, 99]),
        incident_tickets=tickets,
    )


def test_node_silences_reports_closed_and_ongoing_gaps_over_two_hours(expect):
    first_ts, second_ts, third_ts = (
        at(days=8, hours=hour_of_day) for hour_of_day in (8, 10, 17)
    )
    specs = [
        make_node_record("a", "web"),
        make_shift_record("day", "martes 6", "martes 14"),
    ]
    expected = [
        ("a", second_ts, third_ts, 7 * 3600, "web", ["day"]),
        ("a", third_ts, None, 3 * 3600, "web", []),
    ]
    expect(
        "node_silences",
        expected,
        [sample("a", "nan", ts) for ts in (first_ts, second_ts, third_ts)],
        specs,
    )


def test_stuck_series_requires_six_consecutive_equal_nonzero_values(expect):
    values = {
        "freed": [7, 7, 7, "nan", 7, 7, 7, 8],
        "idle": [0] * 6,
        "brief": [7] * 5,
        "still": [1] + [2] * 6,
    }
    expected = [
        ("freed", LOAD, hour(0), hour(6), 7.0, 6, False),
        ("still", LOAD, hour(1), hour(6), 2.0, 6, True),
    ]
    expect(
        "stuck_series",
        expected,
        [message for node in values for message in hourly(node, values[node])],
    )


def test_outlier_detection_requires_five_peers(expect):
    loads = list(zip("abcde", [50.0, 1.0, 2.0, 3.0, 4.0]))
    batch_rows = [
        make_batch_row(node, hour(peer_count), load)
        for peer_count in (4, 5)
        for node, load in loads[:peer_count]
    ]
    expect(
        "peer_outliers",
        [(label(hour(5)), "a", LOAD, "web", 50.0, 3.0, 0.6745 * 47)],
        batch_store=batch_rows,
    )


def test_anomaly_detection_requires_twelve_hours_of_history(expect):
    loads = list(enumerate([9.0, 11.0] * 6 + [20.0]))
    stddev = sqrt(12 / 11)
    batch_rows = [
        make_batch_row(node, hour(n), load)
        for node, start in (("old", 0), ("new", 1))
        for n, load in loads[start:]
    ]
    expected = [(label(hour(12)), "old", LOAD, 20.0, 12, 10.0, stddev, 10 / stddev)]
    expect("rolling_anomalies", expected, batch_store=batch_rows)


def test_threshold_episode_requires_minimum_consecutive_breaches(expect):
    rules = [(1, "load.*", None, None, 5.0, 2), (2, "load.*", "db", None, 5.0, 1)]
    expected = [(1, "a", LOAD, hour(2), hour(4), 3, 6.0, 8.0, UNASSIGNED, [])]
    expect(
        "threshold_episodes",
        expected,
        hourly("a", [9, 5, 6, 8, 7, 1, 9]),
        threshold_rules=rules,
    )


def test_day_audit_flags_missing_duplicated_and_incomplete_days(expect):
    batch_rows = [
        make_batch_row("a", hour(n), 1.0) for n in (*range(2, 26), 50, 50, 97)
    ]
    days = [
        (24, 24, 0, "ok"),
        (0, 0, 0, "missing"),
        (2, 1, 1, "doubled"),
        (1, 1, 0, "incomplete"),
    ]
    expect(
        "batch_view_day_audit",
        [(date(2025, 10, n), *day) for n, day in enumerate(days, 20)],
        batch_store=batch_rows,
    )


def test_archive_rebuild_assigns_hour_before_cutoff_to_previous_day(expect):
    expected = [
        (
            date(2025, 10, 19),
            label(hour(1)),
            "night",
            UNASSIGNED,
            "a",
            LOAD,
            1.0,
            2.5,
            4.0,
            2,
        )
    ]
    expect(
        "batch_view_from_archive",
        expected,
        [sample("a", value, hour(1)) for value in (1, 4, "nan")],
        [SUNDAY_NIGHT],
    )


def test_gap_fill_covers_only_hours_expected_in_batch_view(expect):
    speed_rows = [make_speed_row("lost", hour(3), 2.0)] * 2 + [
        make_speed_row("held", hour(3), 9.0),
        make_speed_row("lost", hour(4), 9.0),
    ]
    expected = [
        (
            MONDAY.date(),
            label(hour(3)),
            UNASSIGNED,
            UNASSIGNED,
            "lost",
            LOAD,
            2.0,
            2.0,
            2.0,
            1,
        )
    ]
    expect(
        "batch_view_gap_fill",
        expected,
        batch_store=[make_batch_row("held", hour(3), 1.0)],
        speed_store=speed_rows,
    )


def test_calendar_labels_use_event_time_at_week_boundary(expect):
    expected = [(0, 0, "2025-10-19T23:59:59", "23:59:59", "Sunday", "domingo", 167)]
    expect(
        "sample_calendar_labels", expected, [sample("a", 1, at(seconds=-1), delay=60)]
    )


def test_ingest_delay_counts_clock_skew_and_late_arrivals(expect):
    metrics = [sample("a", 1, hour(1), delay=delay) for delay in (-61, 2, 3600, 3601)]
    expect(
        "ingest_delay_by_node", [("a", 4, 2000, 3_601_000, 3_601_000, 1, 1)], metrics
    )


def test_repeated_samples_report_distinguishes_duplicates_from_conflicts(expect):
    readings = [
        ("a", "5", 1),
        ("a", "+5.0", 2),
        ("b", "nan", 9),
        ("b", 1, 2),
        ("once", 1, 1),
    ]
    expected = [
        ("a", LOAD, MONDAY, 2, 5.0, 5.0, False),
        ("b", LOAD, MONDAY, 2, 1.0, None, True),
    ]
    expect(
        "repeated_samples_report",
        expected,
        [sample(node, value, MONDAY, delay=delay) for node, value, delay in readings],
    )


def test_partition_audit_reports_offset_gaps_and_malformed_lines(expect):
    metrics = [
        "a.x 1 5",
        Message(None, partition=1),
        Message("bad", partition=1),
        "a.x 2 6",
    ]
    expect(
        "topic_partition_audit",
        [(0, 2, 14, 0, 0, 3, 1, 2, 0.5), (1, 2, 3, 2, 1, 2, 0, 0, 0.5)],
        metrics,
    )


def test_top_senders_excludes_infrequent_nodes_and_indicators(expect):
    metrics = [sample("busy", 1, MONDAY)] * 299 + [sample("quiet", 1, MONDAY, "rare")]
    expect(
        "approx_top_senders", [("nodo", "busy", 299), ("indicador", LOAD, 299)], metrics
    )


def test_indicator_catalog_splits_plugin_on_first_hyphen(expect):
    metrics = (
        hourly("a", [1], "cpu-0-1.idle")
        + hourly("b", [4, "nan"], "cpu-0-1.idle")
        + hourly("a", ["nan"], "up")
    )
    expected = [
        ("cpu-0-1.idle", "cpu", "0-1", 2, 3, 1, 1.0, 4.0),
        ("up", "up", None, 1, 1, 1, None, None),
    ]
    expect("indicator_catalog", expected, metrics)


def test_group_stats_use_group_as_of_sample_time(expect):
    specs = [
        Message(make_node_record("a", "web"), hour(1)),
        Message(make_node_record("a", "db"), hour(1.5)),
    ]
    expected = [
        (label(hour(n)), group, LOAD, 1, 7.0, 7.0, 7.0, 1)
        for n, group in enumerate([UNASSIGNED, "web", "db"])
    ]
    expect("group_stats_as_of", expected, hourly("a", [7, 7, 7]), specs)


def test_dashboard_reports_average_cpu_and_max_disk_usage(expect):
    readings = [
        (LOAD, 1),
        (LOAD, 3),
        ("cpu-0.cpu-idle", 90),
        ("cpu-1.cpu-idle", 70),
        ("thermal-0.temperature", "nan"),
    ]
    readings += [("df-root.percent_bytes-used", 40), ("df-var.percent_bytes-used", 60)]
    expected = [("a", label(MONDAY), UNASSIGNED, 2.0, 20.0, None, 60.0, None, 6)]
    expect(
        "node_hour_dashboard",
        expected,
        [sample("a", value, MONDAY, indicator) for indicator, value in readings],
    )


def test_availability_counts_hours_only_for_nodes_in_specs(expect):
    metrics = [
        sample(node, 1, at(days=2, hours=hour_of_day))
        for node in ("a", "stranger")
        for hour_of_day in (6, 6.5, 7, 20)
    ]
    specs = [
        make_node_record("a", "web"),
        make_shift_record("day", "miercoles 6", "miercoles 14"),
    ]
    first_day = date(2025, 10, 22)
    expected = [
        (first_day, "day", "web", 8, 2, 0.25),
        (first_day, UNASSIGNED, "web", 16, 1, 1 / 16),
    ]
    expected += [
        (date(2025, 10, day), UNASSIGNED, "web", 24, 0, 0.0) for day in range(23, 28)
    ]
    expect("shift_availability", expected, metrics, specs)


def test_shift_is_not_split_at_week_boundary_or_cutoff(expect):
    metrics = [
        sample("a", 1, hour(-1)),
        sample("b", 3, hour(3)),
        sample("a", 9, hour(6)),
    ]
    expected = [("night", hour(-2), hour(6), UNASSIGNED, LOAD, 2, 1.0, 2.0, 3.0, 2)]
    expect("shift_handover_report", expected, metrics, [SUNDAY_NIGHT])


def test_legacy_rule_leaves_monday_hours_of_sunday_shift_unassigned(expect):
    expected = [
        (label(hour(-1)), "night", 1, 1),
        (label(MONDAY), "night", 1, 0),
        (label(MONDAY), UNASSIGNED, 0, 1),
    ]
    expect(
        "shift_wrap_comparison",
        expected,
        hourly("a", [1, 1], since=hour(-1)),
        [SUNDAY_NIGHT],
    )


def test_subtotals_deduplicate_and_weight_by_sample_count(expect):
    batch_rows = [
        make_batch_row("a", hour(3), 1.0, count=3),
        make_batch_row("a", hour(3), 8.0),
        make_batch_row("b", hour(4), 5.0),
    ]
    levels = [
        ("node", "web", "a", 1.0, 1.0, 1.0, 3),
        ("node", "web", "b", 5.0, 5.0, 5.0, 1),
    ]
    levels += [
        ("group", "web", None, 1.0, 2.0, 5.0, 4),
        ("cluster", None, None, 1.0, 2.0, 5.0, 4),
    ]
    expect(
        "daily_rollup_subtotals",
        [(MONDAY.date(), LOAD, *level) for level in levels],
        batch_store=batch_rows,
    )


def test_week_over_week_compares_only_hours_present_in_both_weeks(expect):
    loads = [
        ("a", 3, 6.0),
        ("a", 3 - 168, 2.0),
        ("a", 4, 100.0),
        ("b", 3, 1.0),
        ("b", 3 - 168, 0.0),
    ]
    expected = [("a", LOAD, 1, 6.0, 2.0, 3.0), ("b", LOAD, 1, 1.0, 0.0, None)]
    expect(
        "week_over_week_change",
        expected,
        batch_store=[make_batch_row(node, hour(n), load) for node, n, load in loads],
    )


def test_weekly_profile_interpolates_quantiles(expect):
    batch_rows = [
        make_batch_row("a", hour(3), 1.0),
        make_batch_row("b", hour(3), 2.0),
        make_batch_row("a", hour(3 - 168), 6.0),
    ]
    expect(
        "weekly_profile",
        [("web", LOAD, 3, 3, 2, 3.0, 2.0, 5.6, 6.0)],
        batch_store=batch_rows,
    )


def test_downsampling_keeps_bucket_endpoints_and_earliest_min_and_max(expect):
    retained_points = [(0, 0, 5.0), (1, 0, 1.0), (2, 0, 9.0), (5, 0, 6.0), (6, 6, 7.0)]
    expected = [
        ("a", LOAD, hour(n), hour(bucket), value)
        for n, bucket, value in retained_points
    ]
    expect("chart_downsample", expected, hourly("a", [5, 1, 9, 1, 9, 6, 7]))


def test_counter_rates_count_from_zero_after_reset(expect):
    counter = "eth0.if_octets.rx"
    totals = {50: 100, 70: 700, 80: 300}
    metrics = [
        sample("a", total, at(minutes=minute), counter)
        for minute, total in totals.items()
    ]
    expect(
        "counter_rates", [("a", counter, label(hour(1)), 900.0, 1800, 0.5, 1)], metrics
    )


def test_layer_reconciliation_compares_only_overlapping_hours(expect):
    batch_rows = [
        make_batch_row(node, hour(n), 2.0)
        for node in ("same", "other", "lost")
        for n in (3, 4)
    ]
    readings = [
        ("same", 2.0, "day"),
        ("same", 2.0, "on call"),
        ("other", 3.0, None),
        ("extra", 1.0, None),
    ]
    results_by_node = {
        "same": (1, 2.0, 1, 2.0, "match"),
        "other": (1, 2.0, 1, 3.0, "differs"),
        "lost": (1, 2.0, None, None, "batch_only"),
        "extra": (None, None, 1, 1.0, "speed_only"),
    }
    expected = [
        (label(hour(3)), node, LOAD, *result)
        for node, result in results_by_node.items()
    ]
    speed_rows = [
        make_speed_row(node, hour(3), value, shift) for node, value, shift in readings
    ]
    expect(
        "layer_reconciliation", expected, batch_store=batch_rows, speed_store=speed_rows
    )


def test_merged_view_uses_speed_layer_only_after_last_batch_hour(expect):
    batch_rows = [
        make_batch_row("a", hour(3), 1.0, count=2),
        make_batch_row("a", hour(3), 9.0),
    ]
    speed_rows = [
        make_speed_row("a", hour(n), value)
        for n, value in ((3.5, 9.0), (4, 4.0), (4, 4.0), (4.5, 6.0))
    ]
    expected = [
        (*batch_rows[0], "batch"),
        (label(hour(4)), UNASSIGNED, UNASSIGNED, "a", LOAD, 4.0, 5.0, 6.0, 2, "speed"),
    ]
    expect(
        "serving_merged_view", expected, batch_store=batch_rows, speed_store=speed_rows
    )


def test_bulk_batch_lookup_deduplicates_requests(expect):
    batch_rows = [make_batch_row("a", MONDAY, 1.0), make_batch_row("a", hour(1), 1.0)]
    request_params = [
        (7, "batch", "a"),
        (3, "batch", "a"),
        (1, "speed", "a"),
        (2, "batch", "A"),
    ]
    requests = [(*params, label(MONDAY), MONDAY) for params in request_params]
    expect(
        "batch_lookups_bulk",
        [(*batch_rows[0], 2, 3)],
        batch_store=batch_rows,
        lookup_requests=requests,
    )


def test_bulk_speed_lookup_uses_half_open_minute_range(expect):
    request_params = [
        ("a", "2025-10-20T00:00"),
        ("o'neil", "2025-10-20T00:00"),
        ("a", "2025-10-19T24:00"),
    ]
    requests = [
        (request_id, "speed", *params, MONDAY)
        for request_id, params in enumerate(request_params)
    ]
    speed_rows = [make_speed_row("a", at(seconds=n), 1.0) for n in (0, 59, 60)]
    bounds_ms = (1_760_918_400_000, 1_760_918_460_000)
    expected = [
        (0, "found", *bounds_ms, 2),
        (1, "empty", *bounds_ms, 0),
        (2, "invalid", None, None, None),
    ]
    expect(
        "speed_lookups_bulk", expected, speed_store=speed_rows, lookup_requests=requests
    )


def test_group_history_starts_new_period_only_when_group_changes(expect):
    updates = [(0, "web"), (1, "web"), (2, "db"), (2, None), (3, "web")]
    expected = [
        ("a", 1, "web", hour(0), hour(2)),
        ("a", 2, None, hour(2), hour(3)),
        ("a", 3, "web", hour(3), None),
    ]
    expect(
        "node_group_history",
        expected,
        specs=[Message(make_node_record("a", group), hour(n)) for n, group in updates],
    )


def test_inventory_audit_flags_silent_unknown_and_ungrouped_nodes(expect):
    specs = [
        make_node_record("a", "web"),
        make_node_record("b", None),
        make_node_record("d", "web"),
    ]
    activity = (2, 1, at(hours=1, seconds=1))
    expected = [
        ("a", "web", *activity, "ok"),
        ("b", None, *activity, "no_group"),
        ("c", None, *activity, "unknown"),
    ]
    metrics = [message for node in "abc" for message in hourly(node, [1, "nan"])]
    expect(
        "node_inventory_audit",
        [*expected, ("d", "web", 0, 0, None, "silent")],
        metrics,
        specs,
    )


def test_node_groups_load_uses_latest_record_per_node(expect):
    specs = [
        Message(make_node_record("a", "late"), hour(1)),
        Message(
            make_node_record("a", "early")
            + make_node_record("b", "first")
            + "\n"
            + make_node_record("b", "second"),
            hour(0),
        ),
        Message(make_node_record("c", None), hour(0), partition=1),
        Message(make_node_record("c", "web"), hour(0), partition=0),
        # The second record is intentionally truncated.
        Message(make_node_record("A", "db") + make_node_record("d", "db")[:-3]),
        SUNDAY_NIGHT,
    ]
    expect(
        "node_groups_load",
        [("a", "late"), ("b", "second"), ("c", None), ("A", "db")],
        specs=specs,
    )


def test_batch_lookup_returns_exact_matches_without_deduplicating(expect):
    expected = [make_batch_row("puerta00", hour(22), 1.0)] * 2 + [
        make_batch_row("puerta00", hour(22), None, "idle", count=0)
    ]
    unmatched_rows = [
        make_batch_row(node, hour(22), 2.0) for node in ("Puerta00", "puerta00 ")
    ]
    unmatched_rows += [
        (fecha, *expected[0][1:]) for fecha in ("2025-10-20T22:30", "2025-10-20T23:00")
    ]
    expect("batch_view_lookup", expected, batch_store=expected + unmatched_rows)


def test_sql_time_conversions_across_week_boundary(expect):
    metrics = [
        sample("a", 1, at(seconds=-1)),
        sample("a", 1, MONDAY),
        sample("b", "nan", MONDAY),
    ]
    expected = [
        (1_760_918_399, "2025-10-19T23:00", "23:00:00", "23:59:59", 167, 1),
        (1_760_918_400, "2025-10-20T00:00", "00:00:00", "00:00:00", 0, 2),
    ]
    expect("sql_time_conversions", expected, metrics)
