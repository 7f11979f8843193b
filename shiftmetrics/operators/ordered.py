"""Ordered per-key operations that avoid processing an entire key in a single task.

Each key's rows are split into consecutive *blocks*. Window functions run within a block, and cross-block results are
derived from one or two summary rows per block. Inputs have a ``block`` column that increases with the sort order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import DAY, seconds_between, steps_since_epoch
from shiftmetrics.workspace import materialize


def assign_time_blocks(readings: DataFrame, block_seconds: int = DAY) -> DataFrame:
    """Bucket ``ts`` into blocks. Given at most one row per key and second, a block has up to ``block_seconds`` rows."""
    # A non-nullable block stops joins from pushing down a null filter, so both sides can reuse the same shuffle.
    return readings.withColumn(
        "block", F.coalesce(steps_since_epoch("ts", block_seconds), F.lit(0))
    )


def assign_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into similarly sized blocks, which costs a shuffle. ``order_by`` must be unique per key."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows strictly before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_positions(
    blocks: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the running sum of ``weight`` within a key, and the key's ``total``. Keys must be non-null."""
    key_window = Window.partitionBy(*keys)
    block_weight = F.col("block_weight")
    offsets = (
        blocks.groupBy(*keys, "block")
        .agg(F.sum("weight").alias("block_weight"))
        .select(
            *keys,
            "block",
            (
                F.sum(block_weight).over(so_far(key_window.orderBy("block")))
                - block_weight
            ).alias("offset"),
            F.sum(block_weight).over(key_window).alias("total"),
        )
    )
    position_in_block = F.sum("weight").over(
        so_far(Window.partitionBy(*keys, "block").orderBy(*order_by))
    )
    joined = blocks.join(offsets.hint("merge"), [*keys, "block"])
    return joined.withColumn("position", F.col("offset") + position_in_block).drop(
        "offset"
    )


def find_time_gaps(
    df: DataFrame, keys: Sequence[str], gap_seconds: int, until: Column | None = None
) -> DataFrame:
    """Find gaps in each key's ``ts`` longer than ``gap_seconds``, as ``last_seen``, ``resumed_at`` and ``seconds``.

    If ``until`` is set, the trailing gap after a key's last row also counts, with a null ``resumed_at``. No qualifying
    gap fits inside a block of ``gap_seconds``, so only each block's first and last timestamps are shuffled.
    """
    return (
        df.groupBy(*keys, steps_since_epoch("ts", gap_seconds))
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        .withColumn(
            "resumed_at",
            F.lead("first_seen").over(Window.partitionBy(*keys).orderBy("first_seen")),
        )
        .withColumn(
            "seconds",
            seconds_between("last_seen", F.coalesce("resumed_at", F.lit(until))),
        )
        .filter(F.col("seconds") > gap_seconds)
        .select(*keys, "last_seen", "resumed_at", "seconds")
    )


def runs(
    blocks: DataFrame,
    keys: Sequence[str],
    state_col: str,
    *,
    extremes_of: str | None = None,
    states: Column | None = None,
    least_samples: Column | int = 1,
    weight: Column | int = 1,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows, ordered by ``ts``, with the same ``state_col`` (null-safe).

    Each run has ``first_ts``, ``last_ts``, a ``samples`` count, the ``next_ts`` of the following row (null if there
    is none), its starting ``block``, and the ``min`` and ``max`` of ``extremes_of``. Only runs with at least
    ``least_samples`` samples that satisfy the ``states`` predicate are returned; the rest are filtered out early.
    Each row counts as ``weight`` samples.
    """
    state_filter = F.lit(True) if states is None else states
    run_filter = state_filter & (F.col("samples") >= least_samples)
    agg_funcs = {"min": F.min, "max": F.max} if extremes_of else {}

    at_block_boundary = F.col("opens_block") | F.col("next_ts").isNull()
    is_short_run = F.col("begins") & F.col("ends") & (F.lit(weight) < least_samples)
    block_window = Window.partitionBy(*keys, "block").orderBy("ts")
    fragments = (
        _with_run_boundaries(blocks, block_window, state_col)
        .filter(at_block_boundary | (state_filter & ~is_short_run))
        .withColumn("fragment", F.count_if("begins").over(so_far(block_window)))
        .groupBy(*keys, "block", "fragment", state_col)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum(F.lit(weight)).alias("samples"),
            F.max_by("next_ts", "ts").alias("next_ts"),
            F.bool_or("opens_block").alias("opens_block"),
            *(
                agg_func(extremes_of).alias(name)
                for name, agg_func in agg_funcs.items()
            ),
        )
    )

    # Only a block's first and last fragments can belong to runs that span blocks, so only those are merged per key.
    # Interior fragments, which may be numerous, stay partitioned by block.
    merge_window = Window.partitionBy(*keys, "inner_block").orderBy("first_ts")
    continues_run = F.col("opens_block") & F.lag(state_col).over(
        merge_window
    ).eqNullSafe(F.col(state_col))
    return (
        fragments.filter(at_block_boundary | run_filter)
        .withColumn("inner_block", F.when(~at_block_boundary, F.col("block")))
        .withColumns(
            {
                "begins": ~continues_run,
                "next_ts": F.coalesce("next_ts", F.lead("first_ts").over(merge_window)),
            }
        )
        .withColumn("run", F.count_if("begins").over(so_far(merge_window)))
        .groupBy(*keys, "inner_block", "run", state_col)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("samples").alias("samples"),
            F.max_by("next_ts", "last_ts").alias("next_ts"),
            F.min("block").alias("block"),
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
        )
        .filter(run_filter)
        .drop("inner_block", "run")
    )


def _with_run_boundaries(
    blocks: DataFrame, block_window: WindowSpec, state_col: str
) -> DataFrame:
    """Flag each block's first row and the run boundaries within the block, and add the next row's timestamp."""
    is_block_start = F.lag("ts").over(block_window).isNull()
    return blocks.withColumns(
        {
            "opens_block": is_block_start,
            "begins": is_block_start
            | ~F.lag(state_col).over(block_window).eqNullSafe(F.col(state_col)),
            "ends": ~F.lead(state_col).over(block_window).eqNullSafe(F.col(state_col)),
            "next_ts": F.lead("ts").over(block_window),
        }
    )
