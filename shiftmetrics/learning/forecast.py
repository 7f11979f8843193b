"""Day-ahead forecasting of each node's hourly load.

Load is modelled as a seasonal profile multiplied by the current level. The profile is the mean load by hour of day
for weekdays, Saturdays and Sundays. The level is the exponentially weighted ratio of actual to profile load, so the
forecast adapts to recent changes. Both are computed from sums, so the models for all nodes are fitted in one
aggregation.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import (
    HOUR,
    add_seconds,
    floor_time,
    hour_of_day,
    timestamp_literal,
    seconds_between,
    weekday,
)
from shiftmetrics.functions.statistics import is_finite, weighted_mean
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.hourly import deduplicate_hourly_load
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize

log = logging.getLogger(__name__)

MIN_HISTORY_HOURS = 72
# Half-life, in seconds, of the exponential weights used to estimate the current level.
LEVEL_HALF_LIFE = 36 * HOUR


class ForecastErrors(NamedTuple):
    """Mean absolute errors over the forecast ``hours`` that have an actual load."""

    hours: int
    forecast: float | None
    plain_mean: float | None


def fit_load_models(load: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a ``profile``, ``level`` and ``plain_mean`` for each node with enough load history before ``cutoff``."""
    weight = F.pow(
        0.5, seconds_between("hour", timestamp_literal(cutoff)) / LEVEL_HALF_LIFE
    )
    slot_stats = (
        load.filter(F.col("hour") < timestamp_literal(cutoff))
        .groupBy("nodo", _profile_slot("hour").alias("slot"))
        .agg(
            F.count("*").alias("hours"),
            F.avg("avg").alias("usual"),
            F.sum(weight).alias("weight"),
            F.sum(weight * F.col("avg")).alias("weighted_load"),
        )
    )
    models = slot_stats.groupBy("nodo").agg(
        F.sum("hours").alias("hours"),
        F.map_from_entries(F.collect_list(F.struct("slot", "usual"))).alias("profile"),
        F.try_divide(
            F.sum("weighted_load"), F.sum(F.col("weight") * F.col("usual"))
        ).alias("level"),
        weighted_mean("usual", F.col("hours")).alias("plain_mean"),
    )
    return models.filter(F.col("hours") >= MIN_HISTORY_HOURS)


def forecast_load(
    load: DataFrame, cutoff: datetime, horizon_hours: int = 24
) -> DataFrame:
    """Return the ``forecast`` for each node and hour from ``cutoff`` on, with the ``actual`` load where available."""
    first_hour = floor_time(add_seconds(timestamp_literal(cutoff), HOUR - 1), HOUR)
    hours = F.transform(
        F.sequence(F.lit(0), F.lit(horizon_hours - 1)),
        lambda step: add_seconds(first_hour, step * HOUR),
    )
    modelled = F.coalesce(
        F.try_element_at("profile", _profile_slot("hour")), "plain_mean"
    ) * F.col("level")
    forecast = F.coalesce(
        *(
            F.when(is_finite(value), value)
            for value in (modelled, F.col("plain_mean"), F.lit(0.0))
        )
    )
    actual = load.filter(F.col("hour") >= timestamp_literal(cutoff)).select(
        "nodo", "hour", F.col("avg").alias("actual")
    )
    return (
        fit_load_models(load, cutoff)
        .withColumn("hour", F.explode(hours))
        .select("nodo", "hour", "plain_mean", forecast.alias("forecast"))
        .join(actual, ["nodo", "hour"], "left")
        .select(
            "nodo",
            hour_label("hour").alias("fecha"),
            "actual",
            "forecast",
            "plain_mean",
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> ForecastErrors:
    """Compute the mean absolute error of the forecast and of a baseline that always predicts the node's mean."""
    errors = (
        F.avg(F.abs(F.col(column) - F.col("actual")))
        for column in ("forecast", "plain_mean")
    )
    return ForecastErrors(*forecasts.agg(F.count("actual"), *errors).first())


def _profile_slot(hour_col: str) -> Column:
    """Map a timestamp to one of 72 profile slots: 24 hours each for weekdays, Saturday and Sunday."""
    return F.greatest(weekday(hour_col) - 4, F.lit(0)) * 24 + hour_of_day(hour_col)


def load_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 10, 20, 2)
) -> DataFrame:
    """Forecast each node's load for the day after the cutoff, and log the error against the stored actuals."""
    forecasts = materialize(
        forecast_load(
            deduplicate_hourly_load(DataFolder(spark, data_dir).read("batch_store")),
            cutoff,
        )
    )
    log.info("%s", evaluate_forecasts(forecasts))
    return forecasts.drop("plain_mean")
