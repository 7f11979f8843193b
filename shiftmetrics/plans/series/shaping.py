"""Time series transformations for charts: counter rates, resampling, downsampling and exponential smoothing."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    seconds_between,
    steps_since_epoch,
)
from shiftmetrics.functions.indicators import COUNTERS
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.ordered import assign_time_blocks, so_far
from shiftmetrics.operators.series import deduplicate_samples
from shiftmetrics.schemas import MESSAGE_ORDER, SERIES_KEY
from shiftmetrics.sources.tables import DataFolder

_SLOTS_PER_BLOCK = 10_000
# Within a block, weights are scaled by up to two to this power, well within the range of a double.
_HALF_LIVES_PER_BLOCK = 64
# After this many half-lives of decay, even the largest double underflows to zero.
_HALF_LIVES_TO_UNDERFLOW = 2100


def compute_counter_rates(counters: DataFrame) -> DataFrame:
    """Compute each counter's hourly increase and per-second rate, treating a decrease as a reset to zero.

    Deltas within an hour are computed per series and hour. The delta across an hour boundary needs only the
    previous hour's last reading, so the per-series window shuffles just one row per hour.
    """
    hour_window = Window.partitionBy(*SERIES_KEY, "hour").orderBy("ts")
    hourly = (
        counters.withColumn("hour", floor_time("ts", HOUR))
        .withColumn("previous", F.lag("valor").over(hour_window))
        .groupBy(*SERIES_KEY, "hour")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min_by("valor", "ts").alias("valor"),
            F.max_by("valor", "ts").alias("last_valor"),
            F.sum(_step_increase()).alias("increase"),
            F.sum(_step_resets()).alias("resets"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    hourly = hourly.withColumns(
        {
            "previous": F.lag("last_valor").over(series_window),
            "since": F.lag("last_ts").over(series_window),
        }
    )
    increase = F.col("increase") + _step_increase()
    elapsed_seconds = seconds_between(F.coalesce("since", "first_ts"), "last_ts")
    return hourly.filter(elapsed_seconds > 0).select(
        *SERIES_KEY,
        hour_label("hour").alias("fecha"),
        increase.alias("increase"),
        elapsed_seconds.alias("seconds"),
        (increase / elapsed_seconds).alias("rate"),
        (F.col("resets") + _step_resets()).alias("resets"),
    )


def resample(
    samples: DataFrame, step: int = 15 * MINUTE, max_age: int = HOUR
) -> DataFrame:
    """Resample each series to multiples of ``step`` seconds, forward-filling values less than ``max_age`` seconds old.

    Only the latest sample per slot is shuffled, then forward-filled until the next sample's slot. Long series are
    split into blocks, and samples at the start of a block are replicated into the previous block as lookahead.
    """
    latest = F.max(F.struct("ts", *MESSAGE_ORDER, "valor"))
    first_slot = floor_time(add_seconds("ts", step - 1), step)
    latest_per_slot = (
        samples.filter(F.col("valor").isNotNull())
        .groupBy(first_slot.alias("first_slot"), *SERIES_KEY)
        .agg(
            F.unix_seconds(latest["ts"]).alias("second"), latest["valor"].alias("valor")
        )
    )

    block_seconds = step * _SLOTS_PER_BLOCK
    source_block = steps_since_epoch("first_slot", block_seconds)
    first_target_block = steps_since_epoch(
        add_seconds("first_slot", -max_age), block_seconds
    )
    next_sample_slot = F.lead("first_slot").over(
        Window.partitionBy(*SERIES_KEY, "block").orderBy("first_slot")
    )
    fill_start = F.unix_seconds("first_slot")
    fill_end = F.col("last_second")
    return (
        latest_per_slot.withColumn(
            "block", F.explode(F.sequence(first_target_block, source_block))
        )
        .withColumn(
            "last_second",
            F.least(F.unix_seconds(next_sample_slot), F.col("second") + max_age) - 1,
        )
        .filter((F.col("block") == source_block) & (fill_start <= fill_end))
        .withColumn(
            "slot",
            F.explode(F.sequence(fill_start, fill_end, F.lit(step).cast("bigint"))),
        )
        .selectExpr(
            *SERIES_KEY,
            "timestamp_seconds(slot) AS slot",
            "valor",
            "CAST(slot - second AS INT) AS age_seconds",
        )
    )


def downsample(series: DataFrame, bucket_seconds: int = 6 * HOUR) -> DataFrame:
    """Keep the first, last, minimum and maximum reading per series and time bucket (M4 downsampling)."""
    point = F.struct("ts", "valor")
    m4_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct("valor", "ts")),
        F.min_by(point, F.struct(-F.col("valor"), "ts")),
    )
    buckets = series.groupBy(
        floor_time("ts", bucket_seconds).alias("bucket_start"), *SERIES_KEY
    ).agg(m4_points.alias("chosen"))
    points = buckets.select(
        *SERIES_KEY, "bucket_start", F.inline(F.array_distinct("chosen"))
    )
    return points.select(*SERIES_KEY, "ts", "bucket_start", "valor")


def smooth(series: DataFrame, half_life: float = HOUR) -> DataFrame:
    """Add ``smoothed``, an exponentially weighted moving average (EWMA) with a half-life of ``half_life`` seconds.

    The recurrence is linear, so a series can be split across tasks. Each block is first smoothed independently
    using a weighted running sum seeded with its first reading. The result is then corrected by moving that seed's
    decayed weight to the last smoothed value before the block.
    """
    if half_life <= 0:
        raise ValueError("the half-life must be positive")

    def decay_factor(start: Column | str, end: Column | str) -> Column:
        return F.pow(0.5, seconds_between(start, end) / half_life)

    def reseed_ewma(
        local_ewma: Column, first_value: Column, prior_ewma: Column, weight: Column
    ) -> Column:
        # This evaluation order bounds every partial sum by a weighted mean, which prevents overflow.
        return local_ewma - first_value * weight + prior_ewma * weight

    block_seconds = max(1, min(DAY, int(_HALF_LIVES_PER_BLOCK * half_life)))
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("ts")
    block_end = F.timestamp_seconds((F.col("block") + 1) * block_seconds - 1)
    weighted_value = F.col("valor") * (
        1 - F.coalesce(decay_factor(F.lag("ts").over(block_window), "ts"), F.lit(0.0))
    )
    locally_smoothed = (
        assign_time_blocks(series, block_seconds)
        .withColumns({"gain": weighted_value, "scale": decay_factor("ts", block_end)})
        .withColumn(
            "alone",
            F.sum(F.col("gain") * F.col("scale")).over(so_far(block_window))
            / F.col("scale"),
        )
    )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("block")
    lookback_blocks = (
        math.ceil(_HALF_LIVES_TO_UNDERFLOW * half_life / block_seconds) + 1
    )
    block_summary = F.struct(
        "first_valor",
        "last_alone",
        F.coalesce(decay_factor("since", "last_ts"), F.lit(0.0)).alias("fade"),
    )
    ewma_before_block = F.aggregate(
        "earlier_blocks",
        F.lit(0.0),
        lambda acc, block: reseed_ewma(
            block.last_alone, block.first_valor, acc, block.fade
        ),
    )
    block_seeds = (
        locally_smoothed.groupBy(*SERIES_KEY, "block")
        .agg(
            F.min_by("valor", "ts").alias("first_valor"),
            F.max_by("alone", "ts").alias("last_alone"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("since", F.lag("last_ts").over(series_window))
        .withColumn(
            "earlier_blocks",
            F.collect_list(block_summary).over(
                series_window.rowsBetween(-lookback_blocks, -1)
            ),
        )
        .select(
            *SERIES_KEY,
            "block",
            "since",
            "first_valor",
            ewma_before_block.alias("past"),
        )
    )
    smoothed = reseed_ewma(
        F.col("alone"),
        F.col("first_valor"),
        F.col("past"),
        F.coalesce(decay_factor("since", "ts"), F.lit(0.0)),
    )
    joined = locally_smoothed.join(block_seeds.hint("merge"), [*SERIES_KEY, "block"])
    return joined.select(*SERIES_KEY, "ts", "valor", smoothed.alias("smoothed"))


def _step_increase() -> Column:
    value = F.col("valor")
    previous = F.col("previous")
    return (
        F.when(value >= previous, value - previous)
        .when(value < previous, value)
        .otherwise(0.0)
    )


def _step_resets() -> Column:
    return F.when(F.col("valor") < F.col("previous"), 1).otherwise(0)


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the network and disk counters to per-second rates for each hour, accounting for counter resets."""
    return compute_counter_rates(
        deduplicate_samples(DataFolder(spark, data_dir).samples(indicators=COUNTERS))
    )


def series_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to a 15-minute grid, forward-filling values less than an hour old."""
    return resample(DataFolder(spark, data_dir).samples())


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every series to at most four points per six hours, preserving spikes."""
    return downsample(deduplicate_samples(DataFolder(spark, data_dir).samples()))


def series_smoothing(
    spark: SparkSession, data_dir: str, half_life: float = HOUR
) -> DataFrame:
    """Smooth every series with an EWMA that accounts for irregular sampling and gaps."""
    return smooth(deduplicate_samples(DataFolder(spark, data_dir).samples()), half_life)
