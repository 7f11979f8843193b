"""Recovery of batch view hours that are past the topic's retention, from the archive or the speed view."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import window_day, window_days
from shiftmetrics.operators.hourly import (
    get_view_end_time,
    aggregate_speed_rows_hourly,
    view_rows,
)
from shiftmetrics.operators.labels import Specs
from shiftmetrics.plans.ingest.archive import archive_samples
from shiftmetrics.schemas import BATCH_COLUMNS, SERIES_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.views import BatchView
from shiftmetrics.workspace import materialize_with_metrics, new_folder_path


def rebuild_days(
    samples: DataFrame, specs: Specs, view: BatchView, first_day: date, last_day: date
) -> None:
    """Overwrite a range of window days in ``view`` from archived samples. The time filter is pushed down to the scan."""
    samples_in_range = samples.filter(window_days(first_day, last_day).contains("ts"))
    view.replace_partitions(view.clustered(view_rows(samples_in_range, specs)))


def build_gap_fill_rows(batch_rows: DataFrame, speed_rows: DataFrame) -> DataFrame:
    """Build hourly rows from the speed view for the series hours that past nightly runs missed.

    Hours after the batch view's latest hour are not gaps, since their nightly run is still pending.
    """
    view_end = get_view_end_time(batch_rows)
    candidates = aggregate_speed_rows_hourly(
        speed_rows.filter(
            F.lit(False) if view_end is None else F.col("fecha") < view_end
        )
    )
    candidates, bounds = materialize_with_metrics(
        candidates, first=F.min("fecha"), last=F.max("fecha")
    )
    join_keys = ["fecha", *SERIES_KEY]
    existing_keys = (
        batch_rows.filter(F.col("fecha").between(bounds["first"], bounds["last"]))
        .select(*join_keys)
        .distinct()
    )
    missing = candidates.join(existing_keys.hint("merge"), join_keys, "left_anti")
    return missing.select(window_day("hour").alias("window_day"), *BATCH_COLUMNS)


def batch_view_from_archive(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(1969, 12, 31),
    last_day: date = date(2286, 11, 20),
) -> DataFrame:
    """Archive the topic and rebuild the batch view from the archive alone. Defaults to all possible sample dates."""
    data = DataFolder(spark, data_dir)
    view = BatchView(spark, new_folder_path(spark, "batch-view"))
    archived = archive_samples(
        data.read("metric_messages"), new_folder_path(spark, "archive")
    )
    rebuild_days(archived, data.specs(), view, first_day, last_day)
    return view.rows_by_day()


def batch_view_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the speed view to recover the hourly rows that the nightly runs missed."""
    data = DataFolder(spark, data_dir)
    return build_gap_fill_rows(data.read("batch_store"), data.read("speed_store"))
