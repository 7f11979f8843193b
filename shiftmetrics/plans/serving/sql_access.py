"""Spark SQL access to the batch view and the time conversion functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.files import qualify_path
from shiftmetrics.functions.time_labels import register_sql_functions, weekday_name
from shiftmetrics.schemas import BATCH_VIEW_SCHEMA
from shiftmetrics.sources.tables import DataFolder

# Pre-aggregate across indicators so the two distinct counts have far fewer rows to expand.
SHIFT_GROUP_SUMMARY_SQL = """
    WITH node_hours AS (
        SELECT turno, grupo, nodo, fecha, count(*) AS view_rows, sum(`count`) AS samples
        FROM IDENTIFIER(:view)
        GROUP BY turno, grupo, nodo, fecha
    )
    SELECT turno, grupo, sum(view_rows) AS view_rows, count(DISTINCT nodo) AS nodes, count(DISTINCT fecha) AS hours,
           sum(samples) AS samples, min(fecha) AS first_fecha, max(fecha) AS last_fecha
    FROM node_hours
    GROUP BY turno, grupo
"""

LABELS_PER_SECOND_SQL = """
    SELECT unix_seconds, hour_label(unix_seconds) AS hour_label, clock_hour(unix_seconds) AS clock_hour,
           clock_time(unix_seconds) AS clock_time, hour_of_week(day_name, clock_time(unix_seconds)) AS week_hour,
           samples
    FROM {seconds}
"""


def register_batch_view(
    spark: SparkSession, path: str, name: str, *, persistent: bool = False
) -> None:
    """Register the view at ``path`` as ``name`` in Spark SQL, without copying or modifying its files.

    Creates a session-scoped temporary view by default. With ``persistent``, creates an external table in the session's
    catalog, such as a Hive metastore. Register again after a nightly run to pick up the new day partition.
    """
    if not persistent:
        spark.read.schema(BATCH_VIEW_SCHEMA).parquet(path).createOrReplaceTempView(name)
        return
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, source="parquet")
    metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    )
    if metadata.filter(
        (F.col("col_name") == "Location")
        & (F.col("data_type") == qualify_path(spark, path))
    ).isEmpty():
        raise ValueError(
            f"{name} already names something other than the view at {path}; drop it or choose another"
        )
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def batch_view_sql_report(
    spark: SparkSession, data_dir: str, name: str = "batch_view"
) -> DataFrame:
    """Register the stored batch view and summarise it by shift and group using Spark SQL."""
    register_batch_view(
        spark, DataFolder(spark, data_dir).location("batch_store"), name
    )
    return spark.sql(SHIFT_GROUP_SUMMARY_SQL, args={"view": name})


def sql_time_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the time conversions as SQL functions and apply them to each distinct sample timestamp."""
    register_sql_functions(spark)
    samples = DataFolder(spark, data_dir).samples()
    counts_per_second = (
        samples.groupBy("ts")
        .agg(F.count("*").alias("samples"))
        .select(
            F.unix_seconds("ts").alias("unix_seconds"),
            weekday_name("ts").alias("day_name"),
            "samples",
        )
    )
    return spark.sql(LABELS_PER_SECOND_SQL, seconds=counts_per_second)
