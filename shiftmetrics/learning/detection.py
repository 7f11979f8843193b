"""Supervised incident detection for node hours, using features from samples and labels from operator tickets."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import timestamp_literal
from shiftmetrics.functions.indicators import LOAD
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.learning.surprise import compute_series_z_scores
from shiftmetrics.operators.tickets import with_incident_flag
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize_with_metrics, new_folder_path

log = logging.getLogger(__name__)


def build_node_hour_features(samples: DataFrame) -> DataFrame:
    """Build the ``evidence`` feature array for each node hour, using only samples up to the end of that hour.

    All zeros means no anomaly. Only the load features are indicator-specific, so nodes can have any mix of indicators.
    """
    magnitude = F.asinh(F.abs("surprise"))
    is_load = F.col("indicador") == LOAD
    features = [
        F.max(magnitude),
        F.avg(magnitude),
        F.avg((F.abs("surprise") > 2).cast("double")),
        F.max(F.abs("change")),
        F.max(F.when(is_load, F.asinh("surprise"))),
        F.max(F.when(is_load, F.col("change"))),
    ]
    imputed = F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features))
    return (
        compute_series_z_scores(samples)
        .groupBy("nodo", "hour")
        .agg(imputed.alias("evidence"))
    )


def train_detector(labelled_hours: DataFrame, model_path: str) -> None:
    """Fit a logistic regression of ``incident`` on ``evidence`` and save it to ``model_path``, which must not exist."""
    examples = labelled_hours.select(
        array_to_vector("evidence").alias("features"),
        F.col("incident").cast("double").alias("label"),
    )
    LogisticRegression(family="binomial", regParam=0.01, maxIter=50, tol=1e-4).fit(
        examples
    ).save(model_path)


def score_hours(node_hours: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the incident probability that the saved model predicts from ``evidence``."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        node_hours.withColumn("features", array_to_vector("evidence"))
    )
    return scored.select(
        *node_hours.columns, vector_to_array("probability")[1].alias("score")
    )


def incident_detection(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 10, 26, 2),
    model_path: str | None = None,
) -> DataFrame:
    """Train on the node hours before the cutoff, save the model, and score the hours at or after the cutoff.

    Training requires both incident and non-incident hours before the cutoff. If either class is missing, scoring
    falls back to a heuristic based on each hour's maximum absolute z-score.
    """
    data = DataFolder(spark, data_dir)
    hours = with_incident_flag(
        build_node_hour_features(data.samples()), data.read("incident_tickets")
    )
    is_train = F.col("hour") < timestamp_literal(cutoff)
    incident = F.col("incident")
    hours, counts = materialize_with_metrics(
        hours,
        troubled=F.count_if(is_train & incident),
        calm=F.count_if(is_train & ~incident),
    )
    if counts["troubled"] and counts["calm"]:
        model_path = model_path or new_folder_path(spark, "incident-model")
        train_detector(hours.filter(is_train), model_path)
        log.info(
            "learnt from %d troubled and %d calm hours; model at %s",
            counts["troubled"],
            counts["calm"],
            model_path,
        )
        scored = score_hours(hours.filter(~is_train), model_path)
    else:
        log.warning(
            "no model: %d troubled and %d calm hours to learn from",
            counts["troubled"],
            counts["calm"],
        )
        scored = hours.filter(~is_train).withColumn(
            "score", 1 - F.exp(-F.col("evidence")[0])
        )
    return scored.select("nodo", hour_label("hour").alias("fecha"), "incident", "score")
