"""Baseline statistics per group and indicator, used to choose alert thresholds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lookup import Lookup, estimate_size_in_bytes
from shiftmetrics.operators.series import deduplicate_samples
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize, materialize_with_metrics

_KEY = ("grupo", "indicador")


def clip_outliers(
    series: DataFrame, specs: Specs, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute the mean and standard deviation per group and indicator using iterative sigma clipping.

    Readings are pre-aggregated into value counts, so each iteration processes only distinct values. A group has converged
    once its min and max are within bounds. Only the inliers of unconverged groups go on to the next iteration.
    """

    def within_bounds(col_name: str) -> str:
        return f"abs({col_name} - mean) <= {float(num_stddevs)}D * deviation"

    is_converged = f"low = high OR ({within_bounds('low')} AND {within_bounds('high')})"
    is_unconverged = f"NOT ({is_converged})"
    is_inlier = F.expr(within_bounds("valor"))

    value_counts = materialize(
        specs.with_group(series).groupBy(*_KEY, "valor").agg(F.count("*").alias("uses"))
    )
    stats = _compute_weighted_stats(value_counts).withColumn("samples", F.col("kept"))
    results = []
    while len(results) < max_iterations:
        stats, metrics = materialize_with_metrics(
            stats, open_size=estimate_size_in_bytes(stats, is_unconverged)
        )
        if not metrics["open_size"]:
            break
        results.append(stats.filter(is_converged))
        unconverged = Lookup(stats.filter(is_unconverged), _KEY, metrics["open_size"])
        inliers = unconverged.attach(
            value_counts.select(*_KEY, "valor", "uses"), "inner", where=is_inlier
        )
        value_counts = materialize(inliers.select(*_KEY, "samples", "valor", "uses"))
        stats = _compute_weighted_stats(value_counts, "samples")

    with_rounds = (
        result.withColumn("rounds", F.lit(iteration))
        for iteration, result in enumerate([*results, stats])
    )
    return reduce(DataFrame.unionByName, with_rounds).select(
        *_KEY, "samples", "kept", "rounds", "mean", "deviation"
    )


def _compute_weighted_stats(
    value_counts: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute count-weighted statistics per group. Uses a two-pass variance to avoid catastrophic cancellation."""
    means = value_counts.groupBy(*_KEY).agg(
        F.expr("sum(uses * valor) / sum(uses) AS mean")
    )
    agg_exprs = (
        "sum(uses) AS kept",
        "if(count(*) > 1, sqrt(sum(uses * pow(valor - mean, 2)) / (sum(uses) - 1)), 0D) AS deviation",
        "min(valor) AS low",
        "max(valor) AS high",
    )
    return (
        Lookup.of(means, *_KEY)
        .attach(value_counts, "inner")
        .groupBy(*_KEY, *passthrough_cols, "mean")
        .agg(*map(F.expr, agg_exprs))
    )


def robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean and standard deviation per group and indicator, as a basis for alert thresholds."""
    data = DataFolder(spark, data_dir)
    return clip_outliers(deduplicate_samples(data.samples()), data.specs())
