"""Aggregate expressions that compute and merge the batch view's statistics: min, avg, max and count."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is finite. NaN is also excluded, because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def weighted_mean(value: str, weight: Column) -> Column:
    """Compute the weighted mean over rows with a non-null weight; null if the weights sum to 0."""
    return F.try_divide(F.sum(F.col(value) * weight), F.sum(weight))


def pearson(left: Column | str, right: Column | str) -> Column:
    """Compute the Pearson correlation; null if either column is constant, where Spark's ``corr`` would fail."""
    return F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )


def summary_statistics(value: Column | str = "valor") -> list[Column]:
    """Return the ``min``, ``avg``, ``max`` and ``count`` aggregates over the non-null values."""
    return [
        F.min(value).alias("min"),
        F.avg(value).alias("avg"),
        F.max(value).alias("max"),
        F.count(value).alias("count"),
    ]


def combined_statistics() -> list[Column]:
    """Return the aggregates that roll up pre-aggregated ``min``, ``avg``, ``max`` and ``count`` columns."""
    return [
        F.min("min").alias("min"),
        weighted_mean("avg", F.col("count")).alias("avg"),
        F.max("max").alias("max"),
        F.sum("count").alias("count"),
    ]
