"""Time series preparation: per-second deduplication, hourly means, and rolling baselines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import (
    DAY,
    HOUR,
    add_seconds,
    floor_time,
    steps_since_epoch,
)
from shiftmetrics.functions.indicators import COUNTERS, indicator_matches
from shiftmetrics.operators.ordered import assign_time_blocks
from shiftmetrics.schemas import MESSAGE_ORDER, SERIES_KEY

# Time span of a series that a task processes at once. At up to one reading per second, this also caps packed row size.
SERIES_BLOCK_SECONDS = 8 * DAY
_HISTORY_BLOCK_SECONDS = 60 * DAY


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep the latest non-null ``valor`` per series and ``ts``, so that a resent sample overrides the original."""
    # Duplicates are too rare to justify a sort before the shuffle. ``pack_readings`` reuses this partitioning.
    non_null = samples.filter(F.col("valor").isNotNull()).repartition(_block_hash())
    series_window = Window.partitionBy(_block_hash(), *SERIES_KEY).orderBy(
        "ts", *MESSAGE_ORDER
    )
    latest = non_null.withColumn("next_ts", F.lead("ts").over(series_window)).filter(
        "next_ts IS DISTINCT FROM ts"
    )
    return latest.select("ts", *SERIES_KEY, "valor")


def pack_readings(series: DataFrame) -> DataFrame:
    """Pack readings into one row per series and ``block``, with arrays of sorted epoch ``seconds`` and their ``values``."""
    points = F.sort_array(
        F.collect_list(F.struct(F.unix_seconds("ts").alias("second"), "valor"))
    )
    packed = _aggregate_by_block(series, points.alias("points"))
    return packed.selectExpr(
        *SERIES_KEY, "block", "points.second AS seconds", "points.valor AS values"
    )


def pack_timestamps(samples: DataFrame) -> DataFrame:
    """Pack sample times into one row per series and ``block``, with a sorted array of distinct epoch ``seconds``."""
    timestamps = (
        samples.select(*SERIES_KEY, "ts")
        .filter("ts IS NOT NULL")
        .repartition(_block_hash())
    )
    return _aggregate_by_block(
        timestamps, F.sort_array(F.collect_set(F.unix_seconds("ts"))).alias("seconds")
    )


def _aggregate_by_block(df: DataFrame, agg_expr: Column) -> DataFrame:
    blocks = assign_time_blocks(df, SERIES_BLOCK_SECONDS).withColumn(
        "block_hash", _block_hash()
    )
    return (
        blocks.groupBy("block_hash", *SERIES_KEY, "block")
        .agg(agg_expr)
        .drop("block_hash")
    )


def _block_hash() -> Column:
    """Hash the series key and time block. Used as the leading key, since numbers sort much faster than strings."""
    return F.xxhash64(*SERIES_KEY, steps_since_epoch("ts", SERIES_BLOCK_SECONDS))


def compute_hourly_means(samples: DataFrame) -> DataFrame:
    """Compute the ``avg`` per series and ``hour``, omitting hours with no non-null values."""
    non_null = samples.filter(F.col("valor").isNotNull())
    return non_null.groupBy(*SERIES_KEY, floor_time("ts", HOUR).alias("hour")).agg(
        F.avg("valor").alias("avg")
    )


def compute_hourly_levels(samples: DataFrame) -> DataFrame:
    """Like ``compute_hourly_means``, but a counter's ``avg`` is its per-second rate since the previous hour.

    Counters are cumulative, so only their rate is meaningful. The rate is null in the first hour and on a counter reset.
    """
    non_null = samples.filter(F.col("valor").isNotNull())
    hourly = non_null.groupBy(*SERIES_KEY, floor_time("ts", HOUR).alias("hour")).agg(
        F.avg("valor").alias("mean"),
        F.max("valor").alias("peak"),
        F.max(F.unix_seconds("ts")).alias("last_second"),
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    increase, elapsed_seconds = (
        F.col(name) - F.lag(name).over(series_window)
        for name in ("peak", "last_second")
    )
    level = F.when(~indicator_matches(*COUNTERS), F.col("mean")).when(
        increase >= 0, increase / elapsed_seconds
    )
    return hourly.select(*SERIES_KEY, "hour", level.alias("avg"))


def with_rolling_baseline(hourly: DataFrame, lookback_hours: int) -> DataFrame:
    """Add rolling statistics of ``avg`` over the preceding ``lookback_hours`` clock hours, per series and ``hour``.

    Adds the count (``history_hours``), mean (``baseline``) and sample standard ``deviation``. Long series are
    partitioned into blocks, and each block's trailing rows are replicated into the next to fill its lookback window.
    """
    source_block = steps_since_epoch("hour", _HISTORY_BLOCK_SECONDS)
    last_target_block = steps_since_epoch(
        add_seconds("hour", lookback_hours * HOUR), _HISTORY_BLOCK_SECONDS
    )
    window = (
        Window.partitionBy(*SERIES_KEY, "block")
        .orderBy(F.unix_seconds("hour"))
        .rangeBetween(-lookback_hours * HOUR, -HOUR)
    )
    return (
        hourly.withColumn(
            "block", F.explode(F.sequence(source_block, last_target_block))
        )
        .withColumns(
            {
                "history_hours": F.count("avg").over(window),
                "baseline": F.avg("avg").over(window),
                "deviation": F.stddev_samp("avg").over(window),
            }
        )
        .filter(F.col("block") == source_block)
        .drop("block")
    )
