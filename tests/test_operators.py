"""Test skew-aware joins and scans against in-memory reference implementations."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftmetrics.functions.statistics import combined_statistics
from shiftmetrics.operators.components import with_components
from shiftmetrics.operators.lookup import Lookup, get_broadcast_threshold
from shiftmetrics.operators.ordered import (
    assign_balanced_blocks,
    assign_time_blocks,
    runs,
)
from shiftmetrics.operators.periods import aggregate_periods_by_block
from shiftmetrics.operators.quantiles import quantile, rank_values, with_median
from shiftmetrics.operators.series import compute_hourly_levels, with_rolling_baseline
from tests.builders import READING_SCHEMA, at, make_df
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.graphs import find_connected_components


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("2048", 2048), ("10MB", 10 * 2**20), ("1g", 2**30)],
)
def test_broadcast_threshold_is_read_from_session_config(
    spark, configure, setting, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert get_broadcast_threshold(spark) == limit


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10kb"})
    small, large = (
        Lookup.of(make_df(spark, [(1, "x" * size)], "id bigint, name string"), "id")
        for size in (10, 20_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(small.attach(spark.range(10)))
    assert "Broadcast" not in get_physical_plan(large.attach(spark.range(10)))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    facts_df = spark.range(300, numPartitions=20).selectExpr(
        "nullif(id % 7, 6) AS key", "id"
    )
    lookup_df = make_df(
        spark,
        [(0, 10), (0, 200), (1, 100), (9, 0), (None, 0)],
        "key bigint, low bigint",
    )
    expected_df = facts_df.join(
        lookup_df.withColumnRenamed("key", "other"),
        F.expr("key = other AND id > low"),
        how,
    ).drop("other")
    assert_same_rows(
        Lookup.of(lookup_df, "key").attach(facts_df, how, where=F.expr("id > low")),
        expected_df,
    )


def test_salted_lookup_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(16_000, numPartitions=16).selectExpr("'hot' AS key")
    joined_df = Lookup.of(
        make_df(spark, [("hot", 1)], "key string, value int"), "key"
    ).attach(duplicates_df)
    rows_per_task = Counter(
        collect_sorted_rows(joined_df.select(F.spark_partition_id(), "value"))
    )
    assert rows_per_task.total() == 16_000
    assert max(rows_per_task.values()) < 16_000 / 2


def test_aqe_skew_join_applies_when_grouping_by_join_key(spark, as_if_large, configure):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{name}": "20kb" for name in size_settings})
    facts_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 0) AS key", "id"
    )
    lookup = Lookup.of(
        spark.range(1000).selectExpr("id AS key", "id AS value"), "key", salts=1
    )
    totals_df = lookup.attach(facts_df).groupBy("key").agg(F.sum("id"), F.sum("value"))
    totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_balanced_blocks_split_skewed_key(spark, as_if_large):
    df = spark.range(8000).selectExpr("if(id % 10 = 0, id, 0) AS key", "id")
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                assign_balanced_blocks(df, ["key"], ["id"]).groupBy("block").count()
            )
        )
        < 2000
    )


@pytest.mark.parametrize(
    ("width", "least_samples", "unwanted"),
    [(1, 1, -1), (9, 1, 2), (9, 3, 2), (500, 2, 0)],
)
def test_runs_are_independent_of_block_width(spark, width, least_samples, unwanted):
    rng, state, rows = random.Random(2), 0, []
    for second in sorted(rng.sample(range(3000), 1500)):
        state = rng.choices(
            [state, rng.choice([0, 1, 2, None])], [20 if second > 2000 else 1, 1]
        )[0]
        rows.append(("key", at(seconds=second), state, rng.random()))

    state_runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
    expected = []
    for run, next_run in zip(state_runs, [*state_runs[1:], None], strict=True):
        _, times, (state, *_), values = zip(*run, strict=True)
        if state != unwanted and len(run) >= least_samples:
            expected.append(
                (
                    state,
                    times[0],
                    times[-1],
                    len(run),
                    next_run and next_run[0][1],
                    max(values),
                )
            )

    blocks_df = assign_time_blocks(
        make_df(spark, rows, "key string, ts timestamp, state int, value double"), width
    )
    state_filter = ~F.col("state").eqNullSafe(unwanted)
    result_df = runs(
        blocks_df,
        ["key"],
        "state",
        extremes_of="value",
        states=state_filter,
        least_samples=least_samples,
    )
    assert_same_rows(
        result_df.select("state", "first_ts", "last_ts", "samples", "next_ts", "max"),
        expected,
    )


def test_quantiles_are_exact_when_keys_span_partitions(spark, as_if_large):
    rng = random.Random(4)
    probabilities = (0.0, 0.5, 0.95, 1.0)
    values = {
        "hot": [round(rng.gauss(), 2) for _ in range(5000)],
        "pair": [1.0, 2.0],
        "same": [7.0] * 50,
    }
    df = make_df(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, value double",
    )
    ranked_df = rank_values(df, ["key"], ["value"])
    quantiles_df = ranked_df.groupBy("key").agg(
        *(quantile("value", probability) for probability in probabilities)
    )
    assert_same_rows(
        quantiles_df,
        [(key, *np.quantile(values[key], probabilities).tolist()) for key in values],
    )
    medians_df = (
        with_median(df, ["key"], "value", "median")
        .groupBy("key", "median", "total")
        .count()
    )
    assert_same_rows(
        medians_df,
        [
            (key, statistics.median(values[key]), *[len(values[key])] * 2)
            for key in values
        ],
    )


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(6)
    edges = [(vertex, vertex + 1) for vertex in range(300)] + [
        (400, vertex) for vertex in range(400, 600)
    ]
    edges += [(rng.randrange(600, 1000), rng.randrange(600, 1000)) for _ in range(150)]
    labelled_df = with_components(
        spark.range(1000), "id", make_df(spark, edges, "a bigint, b bigint")
    )
    components_df = (
        labelled_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("id")))
        .drop("component")
    )
    assert_same_rows(
        components_df,
        [
            (sorted(members),)
            for members in find_connected_components(range(1000), edges)
        ],
    )


def test_partial_aggregates_combine_exactly_for_any_period_length(spark):
    rng = random.Random(8)

    def draw_offset() -> float:
        return rng.choice([-1, 1]) * 10 ** rng.uniform(0, 8)

    offsets = {int(draw_offset()) for _ in range(3000)}
    readings = [("n", "i", at(seconds=offset), rng.random()) for offset in offsets]
    periods = [
        (period_id, "n", at(seconds=draw_offset()), at(seconds=round(draw_offset())))
        for period_id in range(400)
    ]
    expected = []
    for period_id, _, start, end in periods:
        if values := [value for _, _, ts, value in readings if start <= ts < end]:
            expected.append(
                (
                    period_id,
                    min(values),
                    statistics.fmean(values),
                    max(values),
                    len(values),
                )
            )

    partials_df = aggregate_periods_by_block(
        make_df(spark, readings, READING_SCHEMA),
        make_df(spark, periods, "id int, nodo string, start timestamp, end timestamp"),
    )
    assert_same_rows(partials_df.groupBy("id").agg(*combined_statistics()), expected)


def test_hourly_level_of_counter_is_per_second_rate(spark):
    totals = list(enumerate([0.0, 3600.0, 10_800.0, 5.0, 3605.0]))
    rows = [
        ("n", name, at(hours=hour), total)
        for name in ("eth.if_octets.rx", "gauge")
        for hour, total in totals
    ]
    levels = [
        row[-1]
        for row in compute_hourly_levels(make_df(spark, rows, READING_SCHEMA))
        .orderBy("indicador", "hour")
        .collect()
    ]
    assert levels == [None, 1.0, 2.0, None, 1.0, *(total for _, total in totals)]


def test_rolling_baseline_spans_block_boundaries(spark):
    rng = random.Random(10)
    means = {at(hours=hour): rng.random() for hour in rng.sample(range(24 * 150), 2000)}
    expected = []
    for hour in means:
        history = [
            means[prior_hour]
            for lag in range(1, 25)
            if (prior_hour := hour - timedelta(hours=lag)) in means
        ]
        expected.append(
            (hour, len(history), statistics.fmean(history) if history else None)
        )

    rows = [("n", "i", hour, mean) for hour, mean in means.items()]
    hourly_df = make_df(
        spark, rows, "nodo string, indicador string, hour timestamp, avg double"
    )
    assert_same_rows(
        with_rolling_baseline(hourly_df, 24).select(
            "hour", "history_hours", "baseline"
        ),
        expected,
    )
