"""Per-shift reports for operators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import (
    HOUR,
    add_seconds,
    epoch_seconds,
    floor_time,
    week_hour,
    window_day,
    window_days,
)
from shiftmetrics.functions.statistics import combined_statistics
from shiftmetrics.operators.hourly import (
    aggregate_samples_hourly,
    deduplicate_hourly_load,
)
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.records import explode_shift_hours
from shiftmetrics.schemas import UNASSIGNED
from shiftmetrics.sources.tables import DataFolder

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def summarise_shift_occurrences(
    samples: DataFrame, spec_messages: DataFrame
) -> DataFrame:
    """Aggregate per shift occurrence, group and indicator, without splitting shifts at day or week boundaries."""
    shift_hours = (
        explode_shift_hours(spec_messages)
        .select("week_hour", "turno", "elapsed", "duration")
        .distinct()
    )
    hourly = (
        Specs.load(spec_messages)
        .with_group(aggregate_samples_hourly(samples))
        .withColumn("week_hour", week_hour("hour"))
    )
    starts_at = add_seconds("hour", -F.col("elapsed") * HOUR)
    ends_at = add_seconds(starts_at, F.col("duration") * HOUR)
    return (
        Lookup.of(shift_hours, "week_hour")
        .attach(hourly, "inner")
        .groupBy(
            "turno",
            starts_at.alias("starts_at"),
            ends_at.alias("ends_at"),
            "grupo",
            "indicador",
        )
        .agg(F.count_distinct("nodo").alias("nodes"), *combined_statistics())
    )


def measure_availability(
    samples: DataFrame, specs: Specs, first_day: date, last_day: date
) -> DataFrame:
    """Compute the fraction of configured node-hours with at least one sample, per window day, shift and group."""
    period = window_days(first_day, last_day)
    all_hours = F.sequence(
        F.lit(epoch_seconds(period.start)),
        F.lit(epoch_seconds(period.end) - HOUR),
        F.lit(HOUR),
    )
    expected_counts = (
        specs.groups.rows.groupBy("grupo")
        .agg(F.count("*").alias("expected"))
        .withColumn(
            "hour",
            F.explode(
                F.transform(all_hours, lambda second: F.timestamp_seconds(second))
            ),
        )
    )
    active_node_hours = (
        samples.filter(period.contains("ts"))
        .select("nodo", floor_time("ts", HOUR).alias("hour"))
        .distinct()
    )
    up_counts = (
        specs.groups.attach(active_node_hours, "inner")
        .groupBy("grupo", "hour")
        .agg(F.count("*").alias("up"))
    )

    hourly = expected_counts.unionByName(up_counts, allowMissingColumns=True).fillna(
        {"grupo": UNASSIGNED, "expected": 0, "up": 0}
    )
    return (
        specs.per_shift(hourly, at="hour")
        .groupBy(window_day("hour").alias("window_day"), "turno", "grupo")
        .agg(F.sum("expected").alias("expected_hours"), F.sum("up").alias("up_hours"))
        .withColumn("availability", F.col("up_hours") / F.col("expected_hours"))
    )


def rank_busiest_nodes(batch_rows: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` nodes by peak load per window day, shift and group, using the stored labels."""
    per_node = (
        deduplicate_hourly_load(batch_rows, "turno")
        .groupBy(window_day("hour").alias("window_day"), "turno", "grupo", "nodo")
        .agg(*combined_statistics())
        .withColumnsRenamed({"max": "peak_load", "avg": "avg_load"})
    )
    # Spark pushes the rank limit down into each task, so even a large group shuffles few rows.
    rank_window = Window.partitionBy("window_day", "turno", "grupo").orderBy(
        F.desc("peak_load"), "nodo"
    )
    ranked = per_node.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked.select(
        "window_day", "turno", "grupo", "place", "nodo", "peak_load", "avg_load"
    )


def estimate_percentiles(samples: DataFrame, specs: Specs) -> DataFrame:
    """Estimate the median and tail percentiles per shift, group and indicator from merged per-task sketches."""
    keys = ["turno", "grupo", "indicador"]
    estimates = F.percentile_approx(
        "valor", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        specs.label(samples.filter(F.col("valor").isNotNull()), at="ts")
        .groupBy(*keys)
        .agg(F.count("*").alias("count"), estimates.alias("estimates"))
        .select(
            *keys,
            "count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            )
        )
    )


def shift_handover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each shift occurrence per group and indicator."""
    data = DataFolder(spark, data_dir)
    return summarise_shift_occurrences(data.samples(), data.read("spec_messages"))


def shift_availability(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 10, 22),
    last_day: date = date(2025, 10, 27),
) -> DataFrame:
    """Report the availability of each group's configured nodes per shift."""
    data = DataFolder(spark, data_dir)
    samples = data.samples()
    return measure_availability(samples, data.specs(), first_day, last_day)


def busiest_nodes_per_shift(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """List the nodes with the highest peak load per day, shift and group."""
    return rank_busiest_nodes(DataFolder(spark, data_dir).read("batch_store"), top_n)


def approx_shift_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of every indicator per shift and group."""
    data = DataFolder(spark, data_dir)
    return estimate_percentiles(data.samples(), data.specs())
