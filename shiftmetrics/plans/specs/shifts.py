"""Load and validate the shift calendar and check its weekly coverage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOUR, HOURS_PER_WEEK, floor_time, week_hour
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.records import SHIFT_COLUMNS, parse_spec_fragments
from shiftmetrics.schemas import MESSAGE_ID
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


class InvalidShiftError(ValueError):
    """Raised when a shift record in the spec topic has days or hours that cannot be parsed."""


def find_rejected_fragments(spec_messages: DataFrame) -> DataFrame:
    """Return the position and rejection ``reason`` of each invalid spec message or fragment."""
    return (
        parse_spec_fragments(spec_messages)
        .filter(F.col("reason").isNotNull())
        .select(*MESSAGE_ID, "piece", "reason")
    )


def load_calendar(spec_messages: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the distinct valid shifts as hour-of-week ranges.

    Invalid records are skipped with a warning, or raise ``InvalidShiftError`` if ``strict`` is set.
    """
    error_info = F.when(
        F.col("reason").isNotNull(), F.struct(*MESSAGE_ID, "piece", "reason")
    )
    records = parse_spec_fragments(spec_messages).filter("nombre IS NOT NULL")
    records, error_metrics = materialize_with_metrics(
        records, count=F.count("reason"), first=F.min(error_info)
    )
    if error_metrics["count"]:
        partition, offset, fragment_index, reason = error_metrics["first"]
        error_message = (
            f"{error_metrics['count']} invalid shift records, "
            f"such as the bad {reason} at partition {partition}, offset {offset}, piece {fragment_index}"
        )
        if strict:
            raise InvalidShiftError(error_message)
        log.warning("skipping %s", error_message)
    return records.filter("reason IS NULL").select(*SHIFT_COLUMNS).distinct()


def check_week_coverage(samples: DataFrame, specs: Specs) -> DataFrame:
    """Return the active shifts, status (gap, single or overlap) and sample count for all 168 hours of the week."""
    week = samples.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
    hours = week.select(
        F.col("id").cast("int").alias("week_hour"), F.lit(0).alias("samples")
    ).unionByName(
        samples.select(week_hour("ts").alias("week_hour"), F.lit(1).alias("samples"))
    )
    coverage = specs.with_roster(
        hours.groupBy("week_hour").agg(F.sum("samples").alias("samples"))
    )
    status = (
        F.when(F.size("turnos") == 0, "gap")
        .when(F.size("turnos") == 1, "single")
        .otherwise("overlap")
    )
    return coverage.select("week_hour", "turnos", status.alias("status"), "samples")


def compare_wrap_rules(samples: DataFrame, specs: Specs) -> DataFrame:
    """Count samples per hour and shift, both with week wraparound and with shifts truncated at Sunday midnight."""
    hourly_counts = materialize(
        samples.groupBy(floor_time("ts", HOUR).alias("hour")).count()
    )
    wrapped = specs.per_shift(hourly_counts, at="hour").withColumn("wrap", F.lit(True))
    truncated = (
        specs.without_wrap()
        .per_shift(hourly_counts, at="hour")
        .withColumn("wrap", F.lit(False))
    )
    return (
        wrapped.unionByName(truncated)
        .groupBy(hour_label("hour").alias("fecha"), "turno")
        .agg(
            F.sum(F.when(F.col("wrap"), F.col("count")).otherwise(0)).alias(
                "samples_wrap"
            ),
            F.sum(F.when(~F.col("wrap"), F.col("count")).otherwise(0)).alias(
                "samples_no_wrap"
            ),
        )
    )


def shift_calendar_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the weekly shift calendar as hour-of-week ranges, including shifts that wrap into the next week."""
    return load_calendar(
        DataFolder(spark, data_dir).read("spec_messages"), strict=strict
    )


def spec_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected spec messages and records so that operators can republish them."""
    return find_rejected_fragments(DataFolder(spark, data_dir).read("spec_messages"))


def shift_week_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the shift calendar for gaps and overlaps, and count the samples in each hour of the week."""
    data = DataFolder(spark, data_dir)
    return check_week_coverage(data.samples(), data.specs())


def shift_wrap_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how samples are reassigned when shifts can wrap past Sunday midnight."""
    data = DataFolder(spark, data_dir)
    return compare_wrap_rules(data.samples(), data.specs())
