"""Node group prediction from load patterns.

The model is an ensemble of random space partitions. Each splits the space of load *signatures* (feature vectors)
into cells with random hyperplanes, and votes for the most frequent group among the other nodes in a node's cell.

Labels are only used as per-cell counts, so a node's own label can be subtracted exactly. This gives leave-one-out
predictions from a single fit, and the model remains a table regardless of the number of groups.
"""

import json
import logging
import math
import random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import hour_of_day, weekday
from shiftmetrics.functions.indicators import LOAD
from shiftmetrics.functions.statistics import pearson
from shiftmetrics.functions.vectors import dot
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.series import compute_hourly_means
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

MIN_HISTORY_HOURS = 24
# Daily seasonality is captured by Fourier terms with one, two and three cycles per day.
_DAILY_HARMONICS = (1, 2, 3)
_SIGNATURE_SIZE = 3 + 2 * len(_DAILY_HARMONICS)
_CELL_KEYS = ("partition", "cell")


class HeldOutAccuracy(NamedTuple):
    """Accuracy of the model and of the majority-class baseline over the ``labelled`` nodes."""

    labelled: int
    model: float | None
    largest_group: float | None


def compute_load_signatures(samples: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and daily/weekend correlations of log load per node with enough history."""
    hourly = compute_hourly_means(
        samples.filter(F.col("indicador") == LOAD)
    ).withColumn("load", F.log1p(F.abs("avg")))
    angle = hour_of_day("hour") * (2 * math.pi / 24)
    seasonal_terms = [
        trig_fn(angle * harmonic)
        for harmonic in _DAILY_HARMONICS
        for trig_fn in (F.cos, F.sin)
    ]
    seasonal_terms.append((weekday("hour") >= 5).cast("double"))
    correlations = [
        F.coalesce(pearson("load", term), F.lit(0.0)) for term in seasonal_terms
    ]
    signature = F.array(F.avg("load"), F.stddev_pop("load"), *correlations)
    nodes = hourly.groupBy("nodo").agg(
        F.count("*").alias("hours"), signature.alias("signature")
    )
    return nodes.filter(F.col("hours") >= MIN_HISTORY_HOURS).drop("hours")


def suggest_groups(
    nodes: DataFrame, ensemble_size: int = 64, seed: int = 0
) -> DataFrame:
    """Predict a ``suggested`` group and its ``confidence`` for nodes with a ``signature`` and a nullable ``grupo``."""
    assignments = materialize(_assign_cells(nodes, ensemble_size, seed))
    first = F.get("leaders", 0)
    second = F.get("leaders", 1)
    label = F.col("grupo")
    first_without_self = first.withField(
        "rank", first["rank"] + first["group"].eqNullSafe(label).cast("int")
    )
    top_group = F.least(first_without_self, second)
    # Down-weight votes from cells with few other labelled nodes.
    weight = -top_group["rank"] / (
        F.col("labelled") - label.isNotNull().cast("int") + 1
    )
    votes = (
        _top_groups_per_cell(assignments)
        .attach(assignments)
        .groupBy("nodo", "grupo", top_group["group"].alias("suggested"))
        .agg(F.coalesce(F.sum(weight) / ensemble_size, F.lit(0.0)).alias("confidence"))
    )
    winner = F.max(F.struct("confidence", "suggested"))
    return votes.groupBy("nodo", "grupo").agg(
        *(winner[name].alias(name) for name in ("suggested", "confidence"))
    )


def compute_held_out_accuracy(suggestions: DataFrame) -> HeldOutAccuracy:
    """Compute the leave-one-out accuracy of the suggestions and the accuracy of a majority-class baseline."""
    group_counts = (
        suggestions.filter(F.col("grupo").isNotNull())
        .groupBy("grupo")
        .agg(
            F.count("*").alias("nodes"),
            F.count_if(F.col("suggested") == F.col("grupo")).alias("right"),
        )
    )
    num_nodes = F.sum("nodes")
    totals = group_counts.agg(
        F.coalesce(num_nodes, F.lit(0)),
        F.sum("right") / num_nodes,
        F.max("nodes") / num_nodes,
    )
    return HeldOutAccuracy(*totals.first())


def _assign_cells(nodes: DataFrame, ensemble_size: int, seed: int) -> DataFrame:
    """Assign each node a ``cell`` in every ``partition``, using random hyperplanes through the median signature."""
    medians = (
        F.percentile_approx(F.col("signature")[index], 0.5)
        for index in range(_SIGNATURE_SIZE)
    )
    nodes, metrics = materialize_with_metrics(
        nodes, count=F.count("*"), centre=F.array(*medians)
    )
    # More nodes allow finer cells. The first partition has a single cell, so that every node receives a vote.
    min_depth = max(1, metrics["count"].bit_length() - 2)
    depths = [0, *(min_depth + index % 4 for index in range(1, ensemble_size))]
    rng = random.Random(seed)
    planes = [
        [[round(rng.gauss(), 3) for _ in range(_SIGNATURE_SIZE)] for _ in range(depth)]
        for depth in depths
    ]

    centre = F.from_json(F.lit(json.dumps(list(metrics["centre"]))), "array<double>")
    cells = F.transform(
        F.from_json(F.lit(json.dumps(planes)), "array<array<array<double>>>"),
        lambda normals: F.xxhash64(
            F.transform(normals, lambda normal: dot(normal, "centred") > 0)
        ),
    )
    centred = nodes.withColumn(
        "centred", F.zip_with("signature", centre, lambda value, median: value - median)
    )
    return centred.select("nodo", "grupo", F.posexplode(cells).alias(*_CELL_KEYS))


def _top_groups_per_cell(assignments: DataFrame) -> Lookup:
    """Return each cell's ``labelled`` node count and its two most frequent groups; ``rank`` is the negated count.

    Leaving one node out can only promote the second group to first, so the remaining groups are not needed.
    """
    counts = (
        assignments.filter(F.col("grupo").isNotNull())
        .groupBy(*_CELL_KEYS, "grupo")
        .count()
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_CELL_KEYS).orderBy(F.desc("count"), "grupo")
    )
    group_entry = F.struct(
        (-F.col("count")).alias("rank"), F.col("grupo").alias("group")
    )
    top_groups = (
        counts.withColumn("place", row_number)
        .filter(F.col("place") <= 2)
        .groupBy(*_CELL_KEYS)
        .agg(F.sort_array(F.collect_list(group_entry)).alias("leaders"))
    )
    cell_sizes = counts.groupBy(*_CELL_KEYS).agg(F.sum("count").alias("labelled"))
    return Lookup.of(
        top_groups.join(cell_sizes.hint("merge"), list(_CELL_KEYS)), *_CELL_KEYS
    )


def group_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a group for every node from its samples, to classify unassigned nodes and find mislabelled ones."""
    data = DataFolder(spark, data_dir)
    signatures = compute_load_signatures(data.samples(indicators=[LOAD]))
    suggestions = materialize(
        suggest_groups(data.specs().with_group(signatures, default=None))
    )
    log.info("%s", compute_held_out_accuracy(suggestions))
    return suggestions
