"""Nightly handover of each day's samples from the speed view to the batch view, with both layers on one topic.

Each batch row records the ``last_arrival`` it includes, and each speed row records its own arrival time. Comparing
the two determines which layer serves a sample, so results stay correct during a handover and after an interrupted one.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOUR, floor_time
from shiftmetrics.functions.statistics import combined_statistics, summary_statistics
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.hourly import with_hour
from shiftmetrics.operators.labels import Specs
from shiftmetrics.plans.batch.nightly import run_nightly
from shiftmetrics.plans.serving.upkeep import compact_speed_rows
from shiftmetrics.schemas import SERIES_KEY, UNASSIGNED, VIEW_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.sources.topics import filter_appended_until
from shiftmetrics.stores.views import BatchView, SpeedView
from shiftmetrics.streaming.replay import replay
from shiftmetrics.streaming.runner import Schedule
from shiftmetrics.streaming.speed import start_speed_view
from shiftmetrics.workspace import materialize, new_folder_path

DEFAULT_RUN_TIMES = tuple(datetime(2025, 10, day, 2) for day in (26, 27, 28))

_SERIES_HOUR_KEY = ("hour", *SERIES_KEY)


def run_handover(
    metric_messages: DataFrame,
    specs: Specs,
    batch: BatchView,
    speed: SpeedView,
    run_time: datetime,
    destination: str,
) -> SpeedView:
    """Run the nightly job and return a new speed view that excludes the samples now in the batch view.

    Stop the stream before calling this, then resume it on the returned view. The old speed view is not modified, so
    a failed handover is safe to retry. Only day partitions that lose samples are rewritten. The new view references
    the other partitions in earlier views, which must be kept until ``compact_speed_rows`` has made a standalone copy.
    """
    run_nightly(
        filter_appended_until(metric_messages, run_time), specs, batch, run_time
    )
    if speed.is_flat():
        return compact_speed_rows(get_unbatched_rows(batch, speed), destination)
    overlap_days, other_days = _split_days_by_overlap(batch, speed)
    new_view = compact_speed_rows(
        materialize(_get_unbatched_rows_for_days(overlap_days, batch, speed)),
        destination,
    )
    new_view.share(speed, other_days)
    return new_view


def get_unbatched_rows(batch: BatchView, speed: SpeedView) -> DataFrame:
    """Return the speed rows not yet aggregated into the batch view. Only overlapping days are compared."""
    overlap_days, other_days = _split_days_by_overlap(batch, speed)
    return (
        _get_unbatched_rows_for_days(overlap_days, batch, speed).union(
            speed.read(other_days)
        )
        if overlap_days
        else speed.read()
    )


def _split_days_by_overlap(
    batch: BatchView, speed: SpeedView
) -> tuple[list[str], list[str]]:
    """Split the speed view's day partitions into those that overlap the batch view and those that don't.

    A day overlaps if any of its speed rows arrived at or before the batch view's last arrival for that day.
    """
    days = speed.partitions()
    common_days = sorted(set(days).intersection(batch.partitions()))
    first_df = (
        speed.read(common_days)
        .groupBy("window_day")
        .agg(F.min("msg_time").alias("first_arrival"))
    )
    last_df = (
        batch.read(common_days)
        .groupBy("window_day")
        .agg(F.max("last_arrival").alias("last_arrival"))
    )
    matches = (
        first_df.join(last_df, "window_day")
        .filter("first_arrival <= last_arrival")
        .selectExpr("string(window_day)")
    )
    overlap_days = [day for (day,) in matches.collect()]
    return overlap_days, [day for day in days if day not in overlap_days]


def _get_unbatched_rows_for_days(
    days: Sequence[str], batch: BatchView, speed: SpeedView
) -> DataFrame:
    # Lead the sort-merge join keys with a hash, since numbers compare much faster than strings.
    key_hash = F.xxhash64(*_SERIES_HOUR_KEY)
    batch_rows = (
        with_hour(batch.read(days)).withColumn("key_hash", key_hash).alias("counted")
    )
    speed_rows = (
        speed.read(days)
        .withColumn("hour", floor_time("fecha", HOUR))
        .withColumn("key_hash", key_hash)
    )
    keys_match = " AND ".join(
        f"speed.{key} = counted.{key}" for key in ("key_hash", *_SERIES_HOUR_KEY)
    )
    is_batched = F.expr(f"{keys_match} AND msg_time <= last_arrival")
    return (
        speed_rows.alias("speed")
        .join(batch_rows.hint("merge"), is_batched, "left_anti")
        .drop("hour", "key_hash")
    )


def build_serving_view(batch: BatchView, speed: SpeedView) -> DataFrame:
    """Combine both views into hourly statistics with per-layer value counts, counting each sample once."""
    speed_hourly = (
        get_unbatched_rows(batch, speed)
        .withColumn("fecha", floor_time("fecha", HOUR))
        .fillna(UNASSIGNED, subset=["turno", "grupo"])
        .groupBy(*VIEW_KEY)
        .agg(*summary_statistics())
        .withColumn("fecha", hour_label("fecha"))
    )
    return (
        batch.rows()
        .selectExpr("*", "count AS batch_count", "0L AS speed_count")
        .unionByName(
            speed_hourly.selectExpr("*", "0L AS batch_count", "count AS speed_count")
        )
        .groupBy(*VIEW_KEY)
        .agg(
            *combined_statistics(),
            *(F.sum(name).alias(name) for name in ("batch_count", "speed_count")),
        )
        .drop("count")
    )


def layers_end_to_end(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Replay the topic through the streaming job and nightly handovers, then return the combined serving view."""
    data = DataFolder(spark, data_dir)
    schedule = Schedule.drain_afresh(spark)
    specs = data.specs()
    batch = BatchView(spark, new_folder_path(spark, "batch-view"))
    speed = SpeedView(spark, new_folder_path(spark, "speed-view"))
    for topic, run_time in replay(data.read("metric_messages"), run_times):
        start_speed_view(
            topic.stream(spark), specs, [speed.write_batch], schedule
        ).awaitTermination()
        if run_time is not None:
            speed = run_handover(
                topic.read(spark),
                specs,
                batch,
                speed,
                run_time,
                new_folder_path(spark, "speed-view"),
            )
    return build_serving_view(batch, speed)
