"""Rolling z-scores for each series and hour, shared by the incident jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.statistics import is_finite
from shiftmetrics.operators.series import compute_hourly_levels, with_rolling_baseline
from shiftmetrics.schemas import SERIES_KEY

HISTORY_HOURS = 72
MIN_HISTORY_HOURS = 3
# Fraction of the values' magnitude added to the standard deviation, so noise in a near-constant series scores low.
NOISE_FLOOR = 0.02


def compute_series_z_scores(samples: DataFrame) -> DataFrame:
    """Aggregate the samples to hourly levels and apply ``compute_level_z_scores``."""
    return compute_level_z_scores(compute_hourly_levels(samples))


def compute_level_z_scores(levels: DataFrame) -> DataFrame:
    """Score each series and ``hour`` with a value against a rolling baseline of the preceding hours.

    * ``surprise``: the signed z-score; the noise floor bounds it between -100 and 100.
    * ``change``: the difference from the baseline relative to the magnitude of the values, between -1 and 1.

    Counters are scored on their rate. Both columns are null when there is insufficient history.
    """
    has_history = F.col("history_hours") >= MIN_HISTORY_HOURS
    residual = F.col("avg") - F.col("baseline")
    magnitude = (F.abs("avg") + F.abs("baseline")) / 2
    scores = {
        "surprise": F.try_divide(
            residual, F.col("deviation") + NOISE_FLOOR * magnitude
        ),
        "change": F.try_divide(residual, 2 * magnitude),
    }
    return with_rolling_baseline(levels, HISTORY_HOURS).select(
        *SERIES_KEY,
        "hour",
        *(
            F.when(has_history & is_finite(expr), expr).alias(name)
            for name, expr in scores.items()
        )
    )
