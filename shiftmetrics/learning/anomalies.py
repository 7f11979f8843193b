"""Unsupervised multivariate anomaly scoring for node hours.

Each series is standardised so that machines of different sizes are comparable, and a node's series of the same type
are averaged into a *signal*. A signal correlation matrix is fitted per group on all its node hours. Each hour is scored
by its Mahalanobis distance: high load with a hot, busy CPU is normal, while high load with an idle CPU is anomalous.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftmetrics.functions import indicators
from shiftmetrics.functions.statistics import is_finite
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.learning.surprise import NOISE_FLOOR
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.series import compute_hourly_levels
from shiftmetrics.schemas import SERIES_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize

# Each series is assigned to the first signal whose pattern matches its indicator.
SIGNALS = {
    "load": indicators.LOAD,
    "cpu_idle": indicators.CPU_IDLE,
    "cpu_wait": indicators.CPU_WAIT,
    "memory_used": indicators.MEMORY_USED,
    "memory_free": indicators.MEMORY_FREE,
    "swap_used": indicators.SWAP_USED,
    "temperature": indicators.TEMPERATURE,
    "network": indicators.NETWORK_BYTES,
    "disk_operations": indicators.DISK_OPERATIONS,
    "disk_percent": indicators.DISK_PERCENT,
    "other": "*",
}
# Shrinkage prior: the number of uncorrelated pseudo-observations added to stabilise estimates for small groups.
PRIOR_HOURS = 24
# Eigenvalue floor, so that a small deviation along a low-variance direction cannot dominate the score.
MIN_VARIANCE = 0.1


def standardise_signals(samples: DataFrame) -> DataFrame:
    """Return each signal's mean z-score per node and ``hour`` with data. Missing signals are null."""
    series_window = Window.partitionBy(*SERIES_KEY)
    mean = F.avg("avg").over(series_window)
    stddev = F.stddev_pop("avg").over(series_window)
    signal = F.coalesce(
        *(
            F.when(indicators.indicator_matches(pattern), name)
            for name, pattern in SIGNALS.items()
        )
    )
    z_score = F.try_divide(F.col("avg") - mean, F.hypot(stddev, NOISE_FLOOR * mean))
    return materialize(
        compute_hourly_levels(samples)
        .withColumns(
            {"signal": signal, "departure": F.when(is_finite(z_score), z_score)}
        )
        .groupBy("nodo", "hour")
        .agg(
            *(
                F.expr(f"avg(departure) FILTER (WHERE signal = '{name}') AS {name}")
                for name in SIGNALS
            )
        )
    )


def fit_correlations(signals: DataFrame) -> DataFrame:
    """Compute pairwise-complete signal ``correlations`` per ``grupo``, as the matrix's flattened upper triangle."""

    def sum_sq(signal: str, other: str) -> str:
        return f"(coalesce(sum({signal} * {signal}) FILTER (WHERE {other} IS NOT NULL), 0) + {PRIOR_HOURS})"

    # One row per signal keeps the aggregate narrow enough for Spark's code generation.
    row = (
        f"coalesce(sum(own * {name}), 0) / sqrt({sum_sq('own', name)} * {sum_sq(name, 'own')})"
        for name in SIGNALS
    )
    return (
        signals.selectExpr(
            "*", f"posexplode(array({', '.join(SIGNALS)})) AS (index, own)"
        )
        .groupBy("grupo", "index")
        .agg(
            F.expr(
                f"slice(array({', '.join(row)}), index + 2, {len(SIGNALS)}) AS later"
            )
        )
        .groupBy("grupo")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(index, later))).later) AS correlations"
            )
        )
    )


def score_anomalies(signals: DataFrame, correlations: DataFrame) -> DataFrame:
    """Add ``signals`` (the non-null signal count), ``score`` and ``strongest_signal`` (its top contributor).

    The score is the Mahalanobis distance normalised for the signal count, so about 1 is typical for any node.
    """
    names = list(SIGNALS)

    # A nested function is pickled by value, so the executors don't need this package installed.
    @F.pandas_udf("signals int, score double, strongest_signal string")
    def score_batch(batch: pd.DataFrame, upper_triangles: pd.Series) -> pd.DataFrame:
        present = batch.notna().to_numpy()
        values = batch.fillna(0.0).to_numpy()
        rows, columns = np.triu_indices(len(names), 1)
        # Rows with the same group and non-null signals share a matrix, so decompose each distinct matrix once.
        masked_triangles = (
            np.stack(upper_triangles) * present[:, rows] * present[:, columns]
        )
        matrix_ids, distinct = pd.factorize(
            pd.Series([triangle.tobytes() for triangle in masked_triangles])
        )
        matrices = np.tile(np.eye(len(names)), (len(distinct), 1, 1))
        matrices[:, rows, columns] = [np.frombuffer(triangle) for triangle in distinct]
        eigenvalues, eigenvectors = (
            part[matrix_ids] for part in np.linalg.eigh(matrices, UPLO="U")
        )
        scaled_projections = np.einsum("hsa,hs->ha", eigenvectors, values) / np.maximum(
            eigenvalues, MIN_VARIANCE
        )
        contributions = values * np.einsum(
            "hsa,ha->hs", eigenvectors, scaled_projections
        )
        signal_count = present.sum(axis=1)
        squared_distance = contributions.sum(axis=1)
        return pd.DataFrame(
            {
                "signals": signal_count,
                "score": np.sqrt(squared_distance / np.maximum(signal_count, 1)),
                "strongest_signal": np.where(
                    squared_distance > 0,
                    np.take(names, contributions.argmax(axis=1)),
                    None,
                ),
            }
        )

    node_hours = Lookup.of(correlations, "grupo").attach(signals)
    scored = node_hours.withColumn(
        "measured", score_batch(F.struct(*names), "correlations")
    )
    return scored.select(
        *(column for column in signals.columns if column not in SIGNALS), "measured.*"
    )


def node_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit signal correlations per group and compute an anomaly score for every node hour."""
    data = DataFolder(spark, data_dir)
    signals = data.specs().with_group(standardise_signals(data.samples()))
    scored = score_anomalies(signals, fit_correlations(signals))
    return scored.select(
        "nodo",
        hour_label("hour").alias("fecha"),
        "grupo",
        "signals",
        "score",
        "strongest_signal",
    )
