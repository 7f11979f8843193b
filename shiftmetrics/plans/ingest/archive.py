"""Persist the metric topic beyond its retention period by archiving samples and quarantining malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import utc_date, week_hour
from shiftmetrics.functions.time_labels import (
    ENGLISH_WEEKDAYS,
    clock_time,
    second_label,
    weekday_name,
)
from shiftmetrics.operators.lines import parse_samples, get_rejected_lines
from shiftmetrics.schemas import MESSAGE_ID, REJECT_SCHEMA, SAMPLE_SCHEMA, SERIES_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.table import PartitionedTable
from shiftmetrics.workspace import new_folder_path


def archive_samples(metric_messages: DataFrame, path: str) -> DataFrame:
    """Append new samples to the archive at ``path`` and return the full archive."""
    archive = _open_arrival_partitioned_table(
        metric_messages.sparkSession, path, SAMPLE_SCHEMA
    )
    _append_new_rows(archive, parse_samples(metric_messages), metric_messages)
    return archive.read()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the samples archived at ``path``."""
    return _open_arrival_partitioned_table(spark, path, SAMPLE_SCHEMA).read()


def quarantine_bad_lines(metric_messages: DataFrame, path: str) -> DataFrame:
    """Append new rejected lines, with their reasons and raw bytes, to ``path`` and return the full table."""
    quarantine = _open_arrival_partitioned_table(
        metric_messages.sparkSession, path, REJECT_SCHEMA
    )
    _append_new_rows(quarantine, get_rejected_lines(metric_messages), metric_messages)
    return quarantine.read()


def label_with_calendar(samples: DataFrame) -> DataFrame:
    """Derive each sample's formatted time, weekday and hour of the week from its ``ts``."""
    return samples.select(
        *MESSAGE_ID,
        second_label("ts").alias("fecha"),
        clock_time("ts").alias("hora_legible"),
        weekday_name("ts", ENGLISH_WEEKDAYS).alias("day_of_week"),
        weekday_name("ts").alias("dia_de_la_semana"),
        week_hour("ts").alias("hora_actual_num"),
    )


def _open_arrival_partitioned_table(
    spark: SparkSession, path: str, schema: str
) -> PartitionedTable:
    """Open a table partitioned by arrival day.

    Messages are read in arrival order, so writes need no shuffle, and clock skew can't scatter rows across partitions.
    """
    return PartitionedTable(spark, path, f"{schema}, arrival_day date", ["arrival_day"])


def _append_new_rows(
    table: PartitionedTable, df: DataFrame, messages: DataFrame
) -> None:
    """Append the rows whose message ID (topic partition and offset) is not already stored.

    An anti-join on message ID, unlike a high-water mark, also backfills gaps left by a failed run. Only the
    arrival days spanned by ``messages`` are scanned, regardless of how much history the table has.
    """
    if table.exists():
        first_day, last_day = messages.agg(
            utc_date(F.min("msg_time")), utc_date(F.max("msg_time"))
        ).first()
        existing = table.read().filter(
            F.col("arrival_day").between(first_day, last_day)
        )
        df = df.join(
            existing.select(*MESSAGE_ID).hint("merge"), list(MESSAGE_ID), "left_anti"
        )
    table.append(df.withColumn("arrival_day", utc_date("msg_time")))


def metric_samples_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metric topic into a new archive of typed samples and return it."""
    archive = archive_samples(
        DataFolder(spark, data_dir).read("metric_messages"),
        new_folder_path(spark, "archive"),
    )
    return archive.select(*MESSAGE_ID, "ts", *SERIES_KEY, "valor")


def metric_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine metric messages that are not valid samples and return each with its rejection reason."""
    messages = DataFolder(spark, data_dir).read("metric_messages")
    return quarantine_bad_lines(messages, new_folder_path(spark, "quarantine")).select(
        *MESSAGE_ID, "reason", "line"
    )


def sample_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample with its formatted time, weekday in English and Spanish, and hour of the week."""
    return label_with_calendar(DataFolder(spark, data_dir).samples())
