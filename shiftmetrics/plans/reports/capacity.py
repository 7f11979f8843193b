"""Capacity planning reports based on the weeks of history in the batch view."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOURS_PER_WEEK, Period, week_hour, window_day
from shiftmetrics.functions.statistics import combined_statistics
from shiftmetrics.operators.hourly import filter_to_period, deduplicate_hourly_rows
from shiftmetrics.operators.quantiles import quantile, rank_values
from shiftmetrics.schemas import SERIES_KEY, STATISTICS
from shiftmetrics.sources.tables import DataFolder


def roll_up_days(batch_rows: DataFrame) -> DataFrame:
    """Compute daily statistics per indicator at node, group and cluster ``level``, with count-weighted averages."""
    per_node = (
        deduplicate_hourly_rows(batch_rows)
        .groupBy(window_day("hour").alias("window_day"), "indicador", "grupo", "nodo")
        .agg(*combined_statistics())
    )
    keys = ["window_day", "indicador"]
    level = (
        F.when(F.grouping("grupo") == 1, "cluster")
        .when(F.grouping("nodo") == 1, "group")
        .otherwise("node")
    )
    return (
        per_node.groupingSets(
            [[*keys, "grupo", "nodo"], [*keys, "grupo"], keys], *keys, "grupo", "nodo"
        )
        .agg(level.alias("level"), *combined_statistics())
        .select(*keys, "level", "grupo", "nodo", *STATISTICS)
    )


def profile_week(batch_rows: DataFrame) -> DataFrame:
    """Compute the mean, exact median and p95 of hourly node averages per group, indicator and hour of the week."""
    keys = ["grupo", "indicador", "week_hour"]
    hourly = deduplicate_hourly_rows(batch_rows).withColumn(
        "week_hour", week_hour("hour")
    )
    return (
        rank_values(hourly, keys, ["avg", "hour"], F.max("max").alias("peak"))
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("node_hours"),
            F.count_distinct("hour").alias("weeks"),
            (F.sum(F.col("avg") * F.col("weight")) / F.sum("weight")).alias("mean"),
            quantile("avg", 0.5).alias("median"),
            quantile("avg", 0.95).alias("p95"),
            F.max("peak").alias("peak"),
        )
    )


def compare_weeks(batch_rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare each series' week ending at ``cutoff`` with the previous week, using only hours present in both."""
    is_current_week = Period.before(cutoff, hours=HOURS_PER_WEEK).contains("hour")
    matched_hours = (
        deduplicate_hourly_rows(
            filter_to_period(
                batch_rows, Period.before(cutoff, hours=2 * HOURS_PER_WEEK)
            )
        )
        .groupBy(*SERIES_KEY, week_hour("hour"))
        .agg(
            F.max(F.when(is_current_week, F.col("avg"))).alias("now"),
            F.max(F.when(~is_current_week, F.col("avg"))).alias("before"),
        )
        .filter(F.col("now").isNotNull() & F.col("before").isNotNull())
    )
    return (
        matched_hours.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.avg("now").alias("avg_now"),
            F.avg("before").alias("avg_before"),
        )
        .withColumn("ratio", F.try_divide("avg_now", "avg_before"))
    )


def daily_rollup_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly view to daily statistics per node, per group and for the whole cluster."""
    return roll_up_days(DataFolder(spark, data_dir).read("batch_store"))


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hour-of-week profile for each group and indicator."""
    return profile_week(DataFolder(spark, data_dir).read("batch_store"))


def week_over_week_change(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 10, 21, 2)
) -> DataFrame:
    """Compare each series' last week with the same hours of the week before."""
    return compare_weeks(DataFolder(spark, data_dir).read("batch_store"), cutoff)
