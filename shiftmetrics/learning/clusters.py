"""Node clustering by daily load profile, for comparing actual usage with the assigned groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import hour_of_day
from shiftmetrics.functions.vectors import mean_vector, vector_sum
from shiftmetrics.operators.hourly import deduplicate_hourly_load
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize_with_metrics


def build_daily_profiles(batch_rows: DataFrame) -> DataFrame:
    """Return each node's mean load by hour of day, normalised to average 1. Incomplete profiles are dropped."""
    hourly = (
        deduplicate_hourly_load(batch_rows)
        .groupBy("nodo", hour_of_day("hour").alias("at"))
        .agg(F.avg("avg").alias("load"))
    )
    nodes = hourly.groupBy("nodo").agg(
        F.sort_array(F.collect_list(F.struct("at", "load")))["load"].alias("loads")
    )
    complete = nodes.withColumn("level", vector_sum("loads") / 24).filter(
        "size(loads) = 24 AND level > 0"
    )
    return complete.select(
        "nodo",
        F.transform("loads", lambda load: load / F.col("level")).alias("profile"),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its Euclidean ``distance`` to the cluster centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is kept.
    """
    profiles, metrics = materialize_with_metrics(profiles, nodes=F.count("*"))
    if metrics["nodes"] > 1:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        # Spark's default solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters, maxIter=100, solver="row", predictionCol="cluster"
        )
        models = [k_means.setSeed(seed).fit(vectors) for seed in range(num_runs)]
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            vectors
        )
    else:
        assigned = profiles.withColumn("cluster", F.lit(0))
    centroids = Lookup.of(
        assigned.groupBy("cluster").agg(mean_vector("profile", 24).alias("centre")),
        "cluster",
    )
    distance = F.sqrt(
        vector_sum(
            F.zip_with("profile", "centre", lambda value, mean: (value - mean) ** 2)
        )
    )
    return centroids.attach(assigned).select(
        "nodo", "profile", "cluster", distance.alias("distance")
    )


def node_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the nodes in the batch view by their daily load profile."""
    return cluster_profiles(
        build_daily_profiles(DataFolder(spark, data_dir).read("batch_store"))
    )
