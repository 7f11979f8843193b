"""Node groups: current assignments, assignment history and an audit against the nodes that send samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.operators.ordered import with_positions
from shiftmetrics.operators.records import get_current_groups
from shiftmetrics.operators.timeline import build_group_periods
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize


def version_group_periods(spec_messages: DataFrame) -> DataFrame:
    """Return each node's group membership periods (SCD Type 2), with ``version`` numbered from 1.

    Republishing an unchanged assignment does not create a new version.
    """
    periods = materialize(build_group_periods(spec_messages)).withColumn(
        "weight", F.lit(1)
    )
    numbered = with_positions(periods, ["nodo"], ["valid_from"])
    return numbered.select(
        "nodo",
        F.col("position").cast("int").alias("version"),
        "grupo",
        "valid_from",
        "valid_to",
    )


def audit_inventory(samples: DataFrame, spec_messages: DataFrame) -> DataFrame:
    """Classify every node in the samples or the spec topic as silent, unknown, no_group or ok."""
    node_activity = samples.groupBy("nodo").agg(
        F.count("*").alias("samples"),
        F.count_distinct("indicador").alias("indicators"),
        F.max("msg_time").alias("last_heard"),
    )
    nodes = node_activity.join(
        get_current_groups(spec_messages).withColumn("specified", F.lit(True)),
        "nodo",
        "full",
    )
    status = (
        F.when(F.col("samples").isNull(), "silent")
        .when(F.col("specified").isNull(), "unknown")
        .when(F.col("grupo").isNull(), "no_group")
        .otherwise("ok")
    )
    return nodes.select(
        "nodo", "grupo", "samples", "indicators", "last_heard", status.alias("status")
    ).fillna(0)


def node_groups_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each node's current group, using the spec records' field names as column names."""
    groups = get_current_groups(DataFolder(spark, data_dir).read("spec_messages"))
    return groups.withColumnsRenamed(
        {"nodo": "servidor_nombre", "grupo": "servidor_grupo"}
    )


def node_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each node's group membership history from the spec topic."""
    return version_group_periods(DataFolder(spark, data_dir).read("spec_messages"))


def node_inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that send samples but have no group, and nodes in the spec topic that send no samples."""
    data = DataFolder(spark, data_dir)
    return audit_inventory(data.samples(), data.read("spec_messages"))
