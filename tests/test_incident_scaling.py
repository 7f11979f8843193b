"""Test that comparing tickets with their node's readings does not shuffle the readings per ticket or time bucket."""

from statistics import fmean

from shiftmetrics.operators.lines import parse_samples
from shiftmetrics.operators.periods import aggregate_periods_by_block
from shiftmetrics.operators.series import pack_readings, deduplicate_samples
from shiftmetrics.plans.alerts.incidents import compare_with_day_before
from tests.builders import READING_SCHEMA, at, make_df, sample, topic
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows


def test_period_within_one_block_has_one_partial_aggregate_per_series(spark):
    readings_df = make_df(
        spark,
        [("n", "i", at(minutes=minute), 1.0) for minute in range(1500)],
        READING_SCHEMA,
    )
    periods_df = make_df(
        spark,
        [(1, "n", at(minutes=7), at(minutes=1403))],
        "id int, nodo string, start timestamp, end timestamp",
    )
    assert collect_sorted_rows(
        aggregate_periods_by_block(readings_df, periods_df).select("id", "count")
    ) == [(1, 1396)]


def test_deduplication_and_packing_use_one_shuffle_without_preceding_sort(spark):
    records = [(3, 2, 1), (2, 1, 9), (1, 1, 1), ("nan", 1, 20)]
    messages_df = topic(
        spark,
        [
            sample("n", value, at(hours=hour), delay=delay)
            for value, hour, delay in records
        ],
    )
    packed_df = pack_readings(deduplicate_samples(parse_samples(messages_df)))
    plan = get_physical_plan(packed_df)
    assert plan.count("Exchange") == 1 and "Sort" not in plan.partition("Exchange")[2]
    assert collect_sorted_rows(packed_df.select("values")) == [([2.0, 3.0],)]


def test_compares_many_tickets_for_one_node_within_and_across_blocks(
    spark, as_if_large
):
    values = {hour: float(hour * 37 % 101) for hour in range(400)}
    periods = [
        (ticket_id, ticket_id % 410, ticket_id % 410 + 1 + ticket_id % 7**3)
        for ticket_id in range(3000)
    ]
    expected = []
    for ticket_id, start, end in periods:
        values_during = [values[hour] for hour in range(start, end) if hour in values]
        values_before = [
            values[hour] for hour in range(start - 24, start) if hour in values
        ]
        if values_during:
            avg_before = fmean(values_before) if values_before else None
            expected.append(
                (
                    ticket_id,
                    "i",
                    "n",
                    len(values_during),
                    fmean(values_during),
                    max(values_during),
                    avg_before,
                )
            )

    rows = [
        (ticket_id, "n", at(hours=start), at(hours=end))
        for ticket_id, start, end in periods
    ]
    tickets_df = make_df(
        spark,
        rows,
        "ticket_id bigint, nodo string, opened_at timestamp, closed_at timestamp",
    )
    samples_df = parse_samples(
        topic(
            spark,
            [sample("n", value, at(hours=hour), "i") for hour, value in values.items()],
        )
    )
    assert_same_rows(
        compare_with_day_before(tickets_df, samples_df, at(days=30)), expected
    )
