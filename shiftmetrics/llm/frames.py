"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.workspace import materialize, materialize_with_metrics

_MIN_NARROW_ROWS_PER_TASK = 50_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def other_columns(df: DataFrame, output_columns: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` whose names are not in ``output_columns``, ignoring case."""
    reserved = {name.lower() for name in output_columns}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in reserved
    ]


def passthrough_struct(df: DataFrame, output_columns: Iterable[str]) -> Column:
    """Pack ``other_columns`` into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(*other_columns(df, output_columns)).alias("row")


def array_literal(values: Sequence[int]) -> Column:
    """Build an array literal. Values are sent to Spark as one string, so any length takes a single call."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark clean up its upstream shuffle files immediately."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df.select("*"))


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` like ``checkpoint_frame`` and compute the named aggregates in the same pass."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metrics(df, **aggregates)


def checkpoint_narrow_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of a few numeric columns, then coalesce it based on row count to avoid tiny tasks."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, rows=F.count("*"))
    return checkpointed_df.coalesce(1 + metrics["rows"] // _MIN_NARROW_ROWS_PER_TASK)


def bottom_k_sample(df: DataFrame, k: int) -> DataFrame:
    """Deterministically sample the ``k`` rows with the lowest ``draw``, a 64-bit hash unique to each row.

    Rows far above the expected cutoff are filtered out first, so the final task doesn't get ``k`` rows per partition.
    """
    df, metrics = checkpoint_with_metrics(df, rows=F.count("*"))
    cutoff = min((2 * k + 100) * 2**64 // max(metrics["rows"], 1), 2**64 - 1) - 2**63
    return df.filter(F.col("draw") <= cutoff).orderBy("draw").limit(k)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Spark reads the setting when a DataFrame is created, so it only affects DataFrames created inside this block.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous)
