"""Sender statistics: indicator catalog, top senders by volume and active series cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import window_day
from shiftmetrics.operators.labels import Specs
from shiftmetrics.schemas import SERIES_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.table import PartitionedTable
from shiftmetrics.workspace import materialize_with_metrics, new_folder_path

# A sketch has 2^14 registers: 16 KB at most, for a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def catalog_indicators(samples: DataFrame) -> DataFrame:
    """Return each indicator's collector plugin, node and sample counts, and value range."""
    plugin_parts = F.split(F.substring_index("indicador", ".", 1), "-", 2)
    return samples.groupBy("indicador").agg(
        F.get(plugin_parts, 0).alias("plugin"),
        F.get(plugin_parts, 1).alias("plugin_instance"),
        F.count_distinct("nodo").alias("nodes"),
        F.count("*").alias("samples"),
        F.count_if(F.col("valor").isNull()).alias("null_values"),
        F.min("valor").alias("min"),
        F.max("valor").alias("max"),
    )


def find_top_senders(samples: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the nodes and indicators that account for at least ``min_share`` of all samples.

    Counts are exact. Partial aggregation per series before the shuffle costs no more than a sketch would.
    """
    dimensions = F.create_map(F.lit("nodo"), "nodo", F.lit("indicador"), "indicador")
    per_series = (
        samples.groupBy(*SERIES_KEY)
        .count()
        .select(F.explode(dimensions).alias("dimension", "name"), "count")
    )
    per_name = per_series.groupBy("dimension", "name").agg(
        F.sum("count").alias("samples")
    )
    per_name, metrics = materialize_with_metrics(
        per_name, total=F.sum("samples") / len(SERIES_KEY)
    )
    return per_name.filter(F.col("samples") >= F.lit(metrics["total"]) * min_share)


class SeriesSketches(PartitionedTable):
    """HyperLogLog sketches of distinct series per window day and group, mergeable over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "window_day date, grupo string, samples bigint, sketch binary",
            ["window_day"],
        )

    def summarise(self, samples: DataFrame, specs: Specs) -> None:
        """Build sketches from ``samples`` and overwrite the affected day partitions."""
        daily_series = samples.groupBy(
            window_day("ts").alias("window_day"), *SERIES_KEY
        ).count()
        # Names contain no whitespace, so a space delimiter can't cause key collisions.
        sketch = F.hll_sketch_agg(F.concat_ws(" ", *SERIES_KEY), SKETCH_LOG_SIZE)
        per_group = specs.with_group(daily_series).groupBy("window_day", "grupo")
        self.replace_partitions(
            per_group.agg(F.sum("count").alias("samples"), sketch.alias("sketch"))
        )

    def totals(self) -> DataFrame:
        """Return sample counts and estimated distinct series per day and group; a null day or group marks a total."""
        series_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        return (
            self.read()
            .cube("window_day", "grupo")
            .agg(F.sum("samples").alias("samples"), series_count.alias("series"))
        )


def indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every indicator that the cluster reports, with its source plugin, node count and value range."""
    return catalog_indicators(DataFolder(spark, data_dir).samples())


def approx_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-volume nodes and indicators in the metric topic."""
    return find_top_senders(DataFolder(spark, data_dir).samples())


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct series per day, per group and overall, from stored daily sketches."""
    data = DataFolder(spark, data_dir)
    sketches = SeriesSketches(spark, new_folder_path(spark, "series-sketches"))
    sketches.summarise(data.samples(), data.specs())
    return sketches.totals()
