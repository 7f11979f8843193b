"""Liveness checks: nodes that stopped reporting and sensors stuck on a constant value."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    Period,
    timestamp_literal,
    seconds_between,
)
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.ordered import assign_time_blocks, find_time_gaps, runs
from shiftmetrics.operators.series import deduplicate_samples
from shiftmetrics.schemas import SERIES_KEY
from shiftmetrics.sources.tables import DataFolder


def find_silences(
    samples: DataFrame, specs: Specs, period: Period, gap_threshold: int = 2 * HOUR
) -> DataFrame:
    """Find gaps over ``gap_threshold`` seconds in each node's samples in ``period``, including trailing gaps."""
    gaps = find_time_gaps(
        samples.filter(period.contains("ts")),
        ["nodo"],
        gap_threshold,
        until=timestamp_literal(period.end),
    )
    return specs.with_shifts(specs.with_group(gaps), at="last_seen")


def find_stuck_runs(
    series: DataFrame, min_samples: int = 6, min_seconds: int = 4 * HOUR
) -> DataFrame:
    """Find long runs of a constant value in each series. Zero is excluded, since it is valid for idle devices."""
    constant_runs = runs(
        assign_time_blocks(series),
        SERIES_KEY,
        "valor",
        states=F.col("valor") != 0,
        least_samples=min_samples,
    )
    stuck = constant_runs.filter(seconds_between("first_ts", "last_ts") >= min_seconds)
    return stuck.select(
        *SERIES_KEY,
        "first_ts",
        "last_ts",
        "valor",
        "samples",
        F.col("next_ts").isNull().alias("ongoing")
    )


def node_silences(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 10, 28, 20)
) -> DataFrame:
    """List each node's reporting gaps of over two hours in the last week, with the shifts on duty."""
    data = DataFolder(spark, data_dir)
    samples = data.samples()
    return find_silences(
        samples, data.specs(), Period.before(run_time, hours=HOURS_PER_WEEK)
    )


def stuck_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck sensors: series that report the same non-zero value for hours."""
    return find_stuck_runs(deduplicate_samples(DataFolder(spark, data_dir).samples()))
