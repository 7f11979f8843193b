"""Audit and repair an append-only batch view that contains duplicates from reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import window_day
from shiftmetrics.functions.time_labels import parse_hour_label
from shiftmetrics.operators.hourly import select_most_complete_rows, with_hour
from shiftmetrics.operators.labels import Specs
from shiftmetrics.schemas import BATCH_COLUMNS, BATCH_VIEW_SCHEMA, VIEW_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.table import PartitionedTable
from shiftmetrics.stores.views import BatchView
from shiftmetrics.workspace import materialize, new_folder_path


def compact(view: BatchView, output_path: str, quarantine_path: str) -> DataFrame:
    """Write the most complete row per key to a new view and return it, with the original row count in ``copies``.

    Duplicates are never summed because they aggregate the same samples. Rows whose ``fecha`` is not a valid hour
    label are written to ``quarantine_path``. Neither path may already exist.
    """
    stored = view.read()
    deduplicated = select_most_complete_rows(
        stored, also_by=["turno", "grupo"], ties_by=["last_arrival"]
    )
    compacted = write_new_view(
        deduplicated, output_path, f"{BATCH_VIEW_SCHEMA}, copies bigint"
    )
    stored.filter(parse_hour_label("fecha").isNull()).select(
        *BATCH_COLUMNS
    ).write.parquet(quarantine_path)
    return compacted


def relabel(view: BatchView, specs: Specs, output_path: str) -> DataFrame:
    """Relabel each stored series and hour with the current shifts and groups, then write and return a new view."""
    hourly = select_most_complete_rows(view.read(), ties_by=["last_arrival"])
    return write_new_view(
        specs.label(hourly, at="hour"), output_path, BATCH_VIEW_SCHEMA
    ).select(*BATCH_COLUMNS)


def audit_days(batch_rows: DataFrame) -> DataFrame:
    """Classify each window day in the stored date range as ``missing``, ``doubled``, ``incomplete`` or ``ok``."""
    per_key = batch_rows.groupBy(*VIEW_KEY).agg(F.count("*").alias("copies"))
    per_hour = per_key.groupBy("fecha").agg(
        F.sum("copies").alias("view_rows"), F.count("*").alias("keys")
    )
    per_day = materialize(
        with_hour(per_hour)
        .groupBy(window_day("hour").alias("window_day"))
        .agg(
            F.sum("view_rows").alias("view_rows"),
            F.count("*").alias("hours"),
            F.sum(F.col("view_rows") - F.col("keys")).alias("extra_rows"),
        )
    )
    all_days = per_day.select(
        F.explode(F.sequence(F.min("window_day"), F.max("window_day"))).alias(
            "window_day"
        )
    )
    status = (
        F.when(F.col("view_rows") == 0, "missing")
        .when(F.col("extra_rows") > 0, "doubled")
        .when(F.col("hours") < 24, "incomplete")
        .otherwise("ok")
    )
    return (
        all_days.join(per_day, "window_day", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def write_new_view(hourly: DataFrame, output_path: str, schema: str) -> DataFrame:
    """Write rows with an ``hour`` column in the ``BatchView`` layout, so later runs and merges can use the table."""
    schema = f"window_day date, {schema}, last_arrival timestamp"
    table = PartitionedTable(
        hourly.sparkSession,
        output_path,
        schema,
        ["window_day"],
        sort_by=["nodo", "fecha"],
    )
    table.create(table.clustered(hourly.withColumn("window_day", window_day("hour"))))
    return table.read().drop("last_arrival")


def batch_view_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored batch view with one row per key."""
    output_dir = new_folder_path(spark, "compacted")
    return compact(
        DataFolder(spark, data_dir).batch_view(),
        f"{output_dir}/view",
        f"{output_dir}/set-aside",
    )


def batch_view_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the stored batch view with the current calendar and groups, without reading the raw samples."""
    data = DataFolder(spark, data_dir)
    return relabel(
        data.batch_view(), data.specs(), new_folder_path(spark, "relabelled")
    )


def batch_view_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify nightly runs that are missing, incomplete or duplicated."""
    return audit_days(DataFolder(spark, data_dir).read("batch_store"))
