"""Check analyses not expressible in SQL against brute-force references, and estimates against their error bounds."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest

from shiftmetrics.functions.indicators import LOAD
from shiftmetrics.operators.lines import parse_samples
from shiftmetrics.plans.alerts.baseline import clip_outliers, robust_baseline
from shiftmetrics.plans.alerts.thresholds import alert_storms
from shiftmetrics.plans.ingest.senders import SeriesSketches, approx_active_series
from shiftmetrics.plans.reports.by_shift import approx_shift_percentiles
from shiftmetrics.plans.series.shaping import resample, smooth
from shiftmetrics.schemas import BATCH_VIEW_SCHEMA
from tests.builders import READING_SCHEMA, at, make_df, label, sample, make_specs, topic
from tests.compare import assert_same_rows, collect_sorted_rows, select
from tests.graphs import find_connected_components


def clip_outliers_reference(values: list[float]) -> tuple:
    """Apply iterative 3-sigma clipping and return (sample count, retained count, iterations, mean, stddev)."""
    retained, iterations = values, 0
    while iterations < 10 and len(set(retained)) > 1:
        mean, stddev = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(values),
        len(retained),
        iterations,
        statistics.fmean(retained),
        statistics.stdev(retained) if len(retained) > 1 else 0.0,
    )


def segment_reference(days: list, loads: list[float]) -> list[tuple]:
    """Run binary segmentation in exact arithmetic and return (first day, last day, day count, mean) per segment."""
    exact_loads = [Fraction(load) for load in loads]

    def sum_squared_errors(values: list[Fraction]) -> Fraction:
        return statistics.pvariance(values) * len(values)

    if candidates := [
        (
            sum_squared_errors(exact_loads[:split])
            + sum_squared_errors(exact_loads[split:]),
            split,
        )
        for split in range(3, len(days) - 2)
    ]:
        min_error, split = min(candidates)
        left_mean = statistics.mean(exact_loads[:split])
        right_mean = statistics.mean(exact_loads[split:])
        if (
            min_error < sum_squared_errors(exact_loads) / 2
            and abs(left_mean - right_mean) > max(abs(left_mean), abs(right_mean)) / 5
        ):
            return segment_reference(days[:split], loads[:split]) + segment_reference(
                days[split:], loads[split:]
            )
    return [(days[0], days[-1], len(days), statistics.fmean(loads))]


def test_alert_storms_match_connected_components(spark, any_folder):
    breaches = select(
        any_folder,
        """SELECT DISTINCT date_trunc('hour', ts), nodo, node_groups.grupo, rule_id
           FROM samples JOIN series_rules USING (nodo, indicador) LEFT JOIN node_groups USING (nodo)
           WHERE valor < lower_limit OR valor > upper_limit""",
    )
    alerts = {(hour, node) for hour, node, _, _ in breaches}
    related_alerts = defaultdict(list)
    for hour, node, group, rule in breaches:
        if group is not None:
            related_alerts[hour, group, rule].append((hour, node))
    edges = [
        (a, b) for members in related_alerts.values() for a in members for b in members
    ]
    edges += [
        ((hour, node), next_alert)
        for hour, node in alerts
        if (next_alert := (hour + timedelta(hours=1), node)) in alerts
    ]

    expected = []
    for storm in find_connected_components(alerts, edges):
        (first_hour, first_node), node_count = min(storm), len(
            {node for _, node in storm}
        )
        expected += [
            (node, label(hour), label(first_hour), first_node, len(storm), node_count)
            for hour, node in storm
        ]
    assert_same_rows(alert_storms(spark, any_folder), expected)


def test_robust_baseline_matches_reference_clipping(spark, any_folder):
    groups = select(
        any_folder,
        """SELECT coalesce(grupo, 'Sin Asignar'), indicador, list(valor)
           FROM readings LEFT JOIN node_groups USING (nodo) GROUP BY ALL""",
    )
    assert_same_rows(
        robust_baseline(spark, any_folder),
        [(*key, *clip_outliers_reference(values)) for *key, values in groups],
    )


def test_clipping_stops_after_ten_iterations(spark):
    values = {
        f"{spikes} spikes": [0.1] * 40 + [100.0**power for power in range(spikes)]
        for spikes in (0, 9, 10, 14)
    }
    readings = [
        ("n", name, at(seconds=index), value)
        for name in values
        for index, value in enumerate(values[name])
    ]
    clipped_df = clip_outliers(
        make_df(spark, readings, READING_SCHEMA), make_specs(spark)
    ).drop("grupo")
    assert_same_rows(
        clipped_df, [(name, *clip_outliers_reference(values[name])) for name in values]
    )


def test_clipping_weights_duplicates_and_preserves_small_variance_at_large_magnitudes(
    spark,
):
    values = {
        "weighed": [1.0] * 30 + [2.0] * 3 + [50.0],
        "high": [1e12 + n % 3 for n in range(60)] + [1e18],
    }
    readings = [
        ("n", name, at(seconds=index), value)
        for name in values
        for index, value in enumerate(values[name])
    ]
    clipped_df = clip_outliers(
        make_df(spark, readings, READING_SCHEMA), make_specs(spark)
    ).drop("grupo")
    assert_same_rows(
        clipped_df, [(name, *clip_outliers_reference(values[name])) for name in values]
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, any_folder
):
    exact = select(
        any_folder,
        """SELECT turno, grupo, indicador, list(valor ORDER BY valor)
           FROM labelled_samples WHERE valor IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_shift_percentiles(spark, any_folder))
    }
    assert len(estimates) == len(exact)
    for *key, values in exact:
        count, *percentiles = estimates[tuple(key)]
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_approx_active_series_is_within_tolerance_of_exact_count(spark, any_folder):
    exact = select(
        any_folder,
        """SELECT window_day, grupo, count(*), count(DISTINCT (nodo, indicador))
           FROM grouped_samples GROUP BY CUBE (window_day, grupo)""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_active_series(spark, any_folder))
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact
    }


def test_sketches_stay_small_and_deduplicate_series_across_days(spark, tmp_path):
    sketches = SeriesSketches(spark, str(tmp_path / "sketches"))
    specs = make_specs(spark)
    for day in (1, 2, 2):
        exprs = (
            f"timestamp_seconds({day} * 86400) AS ts",
            f"string(id + {day} * 50000) AS nodo",
            "'i' AS indicador",
        )
        sketches.summarise(spark.range(200_000).selectExpr(*exprs), specs)
    total = sketches.totals().filter("window_day IS NULL AND grupo IS NULL").first()
    assert (total.samples, total.series) == (400_000, pytest.approx(250_000, rel=0.05))
    assert all(len(row.sketch) < 20_000 for row in sketches.read().collect())


@pytest.mark.parametrize("half_life", [0.5, 30, 3600, 1e7])
def test_smoothing_matches_ewma_recurrence(spark, half_life):
    rng = random.Random(11)
    second = 0
    smoothed = None
    expected = []
    for _ in range(1500):
        gap = int(10 ** rng.uniform(0, 5.5))
        value = rng.uniform(-5, 100)
        second = second + gap
        weight = 0.5 ** (gap / half_life)
        smoothed = (
            value if smoothed is None else weight * smoothed + (1 - weight) * value
        )
        expected.append(("n", "i", at(seconds=second), value, smoothed))
    assert_same_rows(
        smooth(
            make_df(spark, [row[:4] for row in expected], READING_SCHEMA), half_life
        ),
        expected,
    )


@pytest.mark.parametrize(("step", "max_age"), [(1, 300), (7, 20), (60, 10)])
def test_resampling_matches_as_of_lookup_per_slot(spark, step, max_age):
    seconds = sorted(random.Random(12).sample(range(100_000), 3000))
    samples_df = parse_samples(
        topic(
            spark,
            [sample("n", second, at(days=3, seconds=second)) for second in seconds],
        )
    )
    expected = []
    for slot in range(0, 101_000, step):
        latest_index = bisect_right(seconds, slot) - 1
        if latest_index >= 0 and slot - seconds[latest_index] < max_age:
            expected.append(
                (
                    at(days=3, seconds=slot),
                    float(seconds[latest_index]),
                    slot - seconds[latest_index],
                )
            )
    assert_same_rows(
        resample(samples_df, step, max_age).select("slot", "valor", "age_seconds"),
        expected,
    )
