"""Statistical outlier detection on hourly values, against the peer group or the series' own recent history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.hourly import deduplicate_hourly_rows
from shiftmetrics.operators.quantiles import with_median
from shiftmetrics.operators.series import with_rolling_baseline
from shiftmetrics.schemas import SERIES_KEY, UNASSIGNED
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
MAD_SCALE_FACTOR = 0.6745
# A peer group's MAD at or below this tolerance is treated as floating-point noise.
MIN_SPREAD = 1e-9
# A history whose standard deviation is at most this fraction of its mean is treated as constant.
MIN_RELATIVE_DEVIATION = 1e-6

_PEER_GROUP_KEY = ("hour", "grupo", "indicador")


def score_against_peers(
    batch_rows: DataFrame, min_peers: int = 5, score_threshold: float = 3.5
) -> DataFrame:
    """Return hourly values far from their group's median, using the MAD-based modified z-score.

    Unlike the mean, the median is robust to the outliers being detected.
    """
    assigned = deduplicate_hourly_rows(batch_rows).filter(F.col("grupo") != UNASSIGNED)
    hourly = materialize(assigned.select(*_PEER_GROUP_KEY, "nodo", "avg"))
    with_peer_median = with_median(
        hourly, _PEER_GROUP_KEY, "avg", "peer_median"
    ).filter(F.col("total") >= min_peers)
    residual = F.col("avg") - F.col("peer_median")
    return (
        with_median(
            with_peer_median.withColumn("distance", F.abs(residual)),
            _PEER_GROUP_KEY,
            "distance",
            "spread",
        )
        .withColumn(
            "score",
            F.when(
                F.col("spread") > MIN_SPREAD,
                MAD_SCALE_FACTOR * residual / F.col("spread"),
            ),
        )
        .filter(F.abs("score") > score_threshold)
        .select(
            hour_label("hour").alias("fecha"),
            *SERIES_KEY,
            "grupo",
            "avg",
            "peer_median",
            "score"
        )
    )


def score_against_history(
    batch_rows: DataFrame,
    lookback_hours: int = 24,
    min_history_hours: int = 12,
    score_threshold: float = 4.0,
) -> DataFrame:
    """Return hourly values far from the mean of the preceding ``lookback_hours`` clock hours, using the z-score."""
    has_variance = F.col("deviation") > MIN_RELATIVE_DEVIATION * F.abs("baseline")
    return (
        with_rolling_baseline(deduplicate_hourly_rows(batch_rows), lookback_hours)
        .withColumn(
            "score",
            F.when(
                has_variance, (F.col("avg") - F.col("baseline")) / F.col("deviation")
            ),
        )
        .filter(
            (F.col("history_hours") >= min_history_hours)
            & (F.abs("score") > score_threshold)
        )
        .select(
            hour_label("hour").alias("fecha"),
            *SERIES_KEY,
            "avg",
            "history_hours",
            "baseline",
            "deviation",
            "score"
        )
    )


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that deviate from the rest of their group in the same hour."""
    return score_against_peers(DataFolder(spark, data_dir).read("batch_store"))


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a series deviates sharply from its own previous 24 hours."""
    return score_against_history(DataFolder(spark, data_dir).read("batch_store"))
