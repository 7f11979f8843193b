"""Metric statistics for the incidents filed by operators."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import DAY, timestamp_literal
from shiftmetrics.functions.statistics import weighted_mean
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.periods import aggregate_periods_by_block
from shiftmetrics.operators.series import deduplicate_samples
from shiftmetrics.sources.tables import DataFolder


def compare_with_day_before(
    tickets: DataFrame, samples: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate each indicator of a ticket's node while the ticket was open, and add the mean of the prior 24 hours.

    Tickets that are still open are treated as ending at ``run_time``.
    """
    opened_at = F.col("opened_at")
    closed_at = F.coalesce("closed_at", timestamp_literal(run_time))
    periods = tickets.filter(
        F.col("nodo").isNotNull() & (opened_at < closed_at)
    ).select("ticket_id", "nodo", opened_at.alias("start"), closed_at.alias("end"))
    lookback_start = F.timestamp_micros(F.unix_micros(F.min("start")) - DAY * 1_000_000)
    node_ranges = Lookup.of(
        periods.groupBy("nodo").agg(
            lookback_start.alias("start"), F.max("end").alias("end")
        ),
        "nodo",
    )
    samples_in_range = node_ranges.attach(
        samples, "left_semi", where=F.col("ts").between(F.col("start"), F.col("end"))
    )

    group_keys = ("ticket_id", "indicador", "nodo")
    block_stats = aggregate_periods_by_block(
        deduplicate_samples(samples_in_range), periods, lead_seconds=DAY
    )
    combined = (
        block_stats.filter("NOT whole")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("samples"),
            weighted_mean("avg", F.col("count")).alias("avg_during"),
            F.max("max").alias("max_during"),
            weighted_mean("lead_avg", F.col("lead_count")).alias("avg_before"),
        )
    )
    return combined.union(
        block_stats.filter("whole").select(
            *group_keys, "count", "avg", "max", "lead_avg"
        )
    ).filter("samples > 0")


def incident_context(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 10, 28, 20)
) -> DataFrame:
    """For each ticket, compare the node's indicators during the incident with the preceding 24 hours."""
    data = DataFolder(spark, data_dir)
    return compare_with_day_before(
        data.read("incident_tickets"), data.samples(), run_time
    )
