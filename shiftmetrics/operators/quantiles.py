"""Exact quantiles per key. Keys must be non-null.

Spark's ``percentile`` holds all of a key's values in one task's memory. This module counts duplicate values before
the shuffle and ranks the distinct values across tasks, so it scales to keys of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.ordered import assign_balanced_blocks, with_positions


def rank_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row count (``weight``), rank and any extra ``aggregates`` per key and distinct ``order_by`` value.

    Group the result by ``keys`` and aggregate it with ``value_at`` or ``quantile``.
    """
    value_counts = df.groupBy(*keys, *order_by).agg(
        F.count("*").alias("weight"), *aggregates
    )
    return with_positions(
        assign_balanced_blocks(value_counts, keys, order_by), keys, order_by
    )


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate selecting the ranked value at the one-based ``position``, which may depend on ``total``."""
    return F.min(F.when(F.col("position") >= position, F.col(value_col)))


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate computing a quantile of ranked values, interpolating linearly between the nearest two."""
    index = (F.col("total") - 1) * probability
    lower = value_at(value_col, F.floor(index) + 1)
    upper = value_at(value_col, F.ceil(index) + 1)
    return lower + (upper - lower) * F.max(index - F.floor(index))


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the per-key median of ``value_col`` as ``output_col``, and the per-key row count as ``total``.

    ``df`` is read twice, so it should be materialized first.
    """
    medians = (
        rank_values(df, keys, [value_col])
        .groupBy(*keys, "total")
        .agg(quantile(value_col, 0.5).alias(output_col))
    )
    return Lookup.of(medians, *keys, salts=1).attach(df.drop("total"), "inner")
