"""Aggregate samples into hourly rows, and validate and deduplicate the hourly rows of a stored view."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOUR, Period, as_utc, floor_time, window_day
from shiftmetrics.functions.indicators import LOAD
from shiftmetrics.functions.statistics import is_finite, summary_statistics
from shiftmetrics.functions.time_labels import hour_label, parse_hour_label
from shiftmetrics.operators.labels import Specs
from shiftmetrics.schemas import BATCH_COLUMNS, SERIES_KEY, UNASSIGNED

# Deduplication keeps the row that sorts highest on these columns, i.e. the one from the run with the most samples.
COMPLETENESS_SORT_COLUMNS = ("count", "avg", "max", "min")


def aggregate_samples_hourly(samples: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute summary statistics, the ``samples`` count, ``last_arrival`` and ``aggregates`` per ``hour`` and series.

    Partial aggregation means that each series shuffles one row per task and hour, regardless of its size.
    """
    return samples.groupBy(floor_time("ts", HOUR).alias("hour"), *SERIES_KEY).agg(
        *summary_statistics(),
        F.count("*").alias("samples"),
        F.max("msg_time").alias("last_arrival"),
        *aggregates
    )


def view_rows(samples: DataFrame, specs: Specs) -> DataFrame:
    """Build batch view rows from ``samples``, including ``window_day``, ``samples`` and ``last_arrival``.

    Shifts depend only on the hour and groups only on the node, so labels are joined after the hourly
    aggregation, when there are far fewer rows.
    """
    labelled = specs.label(aggregate_samples_hourly(samples), at="hour").withColumn(
        "fecha", hour_label("hour")
    )
    return labelled.select(
        window_day("hour").alias("window_day"),
        *BATCH_COLUMNS,
        "samples",
        "last_arrival"
    )


def aggregate_speed_rows_hourly(speed_df: DataFrame) -> DataFrame:
    """Deduplicate replayed speed layer rows and aggregate them to the batch view schema, plus ``hour``."""
    return (
        speed_df.filter("indicador IS NOT NULL")
        .fillna(UNASSIGNED, subset=["turno", "grupo"])
        .distinct()
        .groupBy(floor_time("fecha", HOUR).alias("hour"), "turno", "grupo", *SERIES_KEY)
        .agg(*summary_statistics(F.when(is_finite("valor"), F.col("valor"))))
        .withColumn("fecha", hour_label("hour"))
    )


def with_hour(view_df: DataFrame) -> DataFrame:
    """Parse ``fecha`` into an ``hour`` timestamp, dropping rows without a valid hour label."""
    # The generator blocks predicate pushdown, which would parse each label twice.
    return view_df.withColumn(
        "hour", F.explode(F.array(parse_hour_label("fecha")))
    ).filter("hour IS NOT NULL")


def get_view_end_time(view_df: DataFrame) -> Column | None:
    """Return the end of the latest stored hour as a literal for predicate pushdown, or None if no hour is stored."""
    latest_hour = (
        with_hour(view_df.select("fecha").distinct())
        .agg(F.max(F.unix_seconds("hour")))
        .first()[0]
    )
    return (
        None if latest_hour is None else F.timestamp_seconds(F.lit(latest_hour + HOUR))
    )


def filter_to_period(view_df: DataFrame, period: Period) -> DataFrame:
    """Keep the hours that start within ``period``. Labels sort chronologically, so the filter is pushed down."""
    start, end = (
        (as_utc(bound) + timedelta(hours=1, microseconds=-1)).strftime("%Y-%m-%dT%H:00")
        for bound in period
    )
    return view_df.filter((F.col("fecha") >= start) & (F.col("fecha") < end))


def has_valid_statistics() -> Column:
    """Return whether a stored row has a positive count and finite statistics."""
    return (F.col("count") > 0) & is_finite("min") & is_finite("avg") & is_finite("max")


def select_most_complete_rows(
    view_df: DataFrame, also_by: Sequence[str] = (), ties_by: Sequence[str] = ()
) -> DataFrame:
    """Return the statistics and ``ties_by`` columns of the most complete row per ``hour``, series and ``also_by``.

    ``copies`` is the row count before deduplication. Rows without a valid hour label are dropped.
    """
    keys = ("hour", *SERIES_KEY, *also_by)
    best_row = F.max(F.struct(*COMPLETENESS_SORT_COLUMNS, *ties_by))
    deduplicated = (
        with_hour(view_df)
        .groupBy(*keys)
        .agg(best_row.alias("best"), F.count("*").alias("copies"))
    )
    return deduplicated.select(
        hour_label("hour").alias("fecha"), *keys, "best.*", "copies"
    )


def deduplicate_hourly_rows(view_df: DataFrame, *also_by: str) -> DataFrame:
    """Keep one valid row per series, ``hour`` and ``also_by``, so overlapping shifts and reruns count once."""
    return select_most_complete_rows(
        view_df.filter(has_valid_statistics()), also_by, ties_by=["grupo"]
    ).drop("copies")


def deduplicate_hourly_load(view_df: DataFrame, *also_by: str) -> DataFrame:
    """Filter to the load indicator and apply ``deduplicate_hourly_rows``."""
    return deduplicate_hourly_rows(view_df.filter(F.col("indicador") == LOAD), *also_by)
