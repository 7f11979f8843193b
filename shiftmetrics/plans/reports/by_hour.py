"""Hourly tables for dashboards: one wide row per node, and one row per group and indicator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOUR, floor_time
from shiftmetrics.functions.indicators import (
    CPU_IDLE,
    DISK_PERCENT,
    LOAD,
    MEMORY_USED,
    TEMPERATURE,
    indicator_matches,
)
from shiftmetrics.functions.statistics import summary_statistics, weighted_mean
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.hourly import aggregate_samples_hourly
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.timeline import SpecTimeline
from shiftmetrics.schemas import STATISTICS, UNASSIGNED
from shiftmetrics.sources.tables import DataFolder


def pivot_node_hours(samples: DataFrame, specs: Specs) -> DataFrame:
    """Pivot load, CPU, memory, disk and temperature into columns for each node and hour that has samples."""

    def mean_for(pattern: str):
        return weighted_mean("avg", F.when(indicator_matches(pattern), F.col("count")))

    def max_for(pattern: str):
        return F.max(F.when(indicator_matches(pattern), F.col("max")))

    measures = {
        "load": mean_for(LOAD),
        "cpu_busy": 100 - mean_for(CPU_IDLE),
        "memory_used": mean_for(MEMORY_USED),
        "disk_percent": max_for(DISK_PERCENT),
        "temperature": max_for(TEMPERATURE),
        "indicators": F.count("*"),
    }
    pivoted = (
        aggregate_samples_hourly(samples)
        .groupBy("nodo", "hour")
        .agg(*(column.alias(name) for name, column in measures.items()))
    )
    return specs.with_group(pivoted).select(
        "nodo", hour_label("hour").alias("fecha"), "grupo", *measures
    )


def summarise_groups_as_of(samples: DataFrame, timeline: SpecTimeline) -> DataFrame:
    """Compute hourly statistics per group and indicator, using each node's group as of the sample's event time."""
    return (
        timeline.with_group(samples, known_at="ts", default=UNASSIGNED)
        .groupBy(floor_time("ts", HOUR).alias("hour"), "grupo", "indicador")
        .agg(F.count_distinct("nodo").alias("nodes"), *summary_statistics())
        .select(
            hour_label("hour").alias("fecha"),
            "grupo",
            "indicador",
            "nodes",
            *STATISTICS
        )
    )


def node_hour_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the samples into one wide row per node and hour."""
    data = DataFolder(spark, data_dir)
    return pivot_node_hours(data.samples(), data.specs())


def group_stats_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time hourly group statistics that are unaffected by later node reassignments."""
    data = DataFolder(spark, data_dir)
    return summarise_groups_as_of(
        data.samples(), SpecTimeline(data.read("spec_messages"))
    )
