"""Merge and reconcile the batch and speed layers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOUR, floor_time
from shiftmetrics.functions.statistics import is_finite, summary_statistics
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.hourly import (
    get_view_end_time,
    select_most_complete_rows,
    has_valid_statistics,
    aggregate_speed_rows_hourly,
    deduplicate_hourly_rows,
    with_hour,
)
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.schemas import BATCH_COLUMNS, SERIES_KEY, STATISTICS
from shiftmetrics.sources.tables import DataFolder


def merge_layers(batch_rows: DataFrame, speed_rows: DataFrame) -> DataFrame:
    """Union the batch rows with hourly speed aggregates after the latest batch hour, tagging each with ``layer``."""
    cutoff = get_view_end_time(batch_rows)
    speed = aggregate_speed_rows_hourly(
        speed_rows if cutoff is None else speed_rows.filter(F.col("fecha") >= cutoff)
    )
    batch = select_most_complete_rows(batch_rows, also_by=["turno", "grupo"])
    return batch.select(*BATCH_COLUMNS, F.lit("batch").alias("layer")).unionByName(
        speed.select(*BATCH_COLUMNS, F.lit("speed").alias("layer"))
    )


def reconcile_layers(batch_rows: DataFrame, speed_rows: DataFrame) -> DataFrame:
    """Compare the layers per series over their common hours, deduplicating across shifts, reruns and replays."""
    batch_rows = batch_rows.filter(has_valid_statistics())
    valid_samples = speed_rows.filter(
        F.col("indicador").isNotNull() & is_finite("valor")
    ).select(
        floor_time("fecha", HOUR).alias("hour"),
        F.col("fecha").alias("ts"),
        *SERIES_KEY,
        "valor",
    )
    # The layers overlap by only about a day, so filter to the common hours first to avoid shuffling the rest.
    batch_hours = with_hour(batch_rows.select("fecha").distinct())
    speed_hours = valid_samples.select("hour").distinct()
    common_hours = Lookup.of(batch_hours.join(speed_hours, "hour", "left_semi"), "hour")

    join_keys = ["hour", *SERIES_KEY]
    batch = deduplicate_hourly_rows(
        replace(common_hours, keys=("fecha",)).attach(batch_rows, "left_semi")
    )
    speed = (
        common_hours.attach(valid_samples, "left_semi")
        .distinct()
        .groupBy(*join_keys)
        .agg(*summary_statistics())
    )
    joined = batch.select(*join_keys, F.struct(*STATISTICS).alias("batch")).join(
        speed.select(*join_keys, F.struct(*STATISTICS).alias("speed")),
        join_keys,
        "full",
    )
    status = (
        F.when(F.col("speed").isNull(), "batch_only")
        .when(F.col("batch").isNull(), "speed_only")
        .when(
            F.col("batch").dropFields("avg") == F.col("speed").dropFields("avg"),
            "match",
        )
        .otherwise("differs")
    )
    stats = [
        F.col(layer)[name].alias(f"{layer}_{name}")
        for layer in ("batch", "speed")
        for name in ("count", "avg")
    ]
    return joined.select(
        hour_label("hour").alias("fecha"), *SERIES_KEY, *stats, status.alias("status")
    )


def serving_merged_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an up-to-date hourly view of historical batch rows plus aggregated speed rows since the last run."""
    data = DataFolder(spark, data_dir)
    return merge_layers(data.read("batch_store"), data.read("speed_store"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the batch and speed layers to detect missing or mismatched samples."""
    data = DataFolder(spark, data_dir)
    return reconcile_layers(data.read("batch_store"), data.read("speed_store"))
