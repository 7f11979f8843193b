"""Threshold rule evaluation over the whole topic: sustained breaches and alert storms."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOUR, floor_time, seconds_between
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.components import with_components
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.ordered import runs, so_far
from shiftmetrics.operators.rules import ThresholdRules
from shiftmetrics.operators.series import pack_readings, deduplicate_samples
from shiftmetrics.schemas import SERIES_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize


def find_episodes(series: DataFrame, specs: Specs, rules: ThresholdRules) -> DataFrame:
    """Find runs of at least ``hits`` consecutive breaching readings, per rule and series."""
    evaluated = rules.check_packed(specs.with_group(pack_readings(series)))
    partition_keys = ["rule_id", *SERIES_KEY, "hits", "grupo"]
    episodes = runs(
        evaluated,
        partition_keys,
        "breach",
        extremes_of="valor",
        states=F.col("breach"),
        least_samples=F.col("hits"),
    )
    return specs.with_shifts(episodes, at="first_ts").select(
        "rule_id",
        *SERIES_KEY,
        "first_ts",
        "last_ts",
        "samples",
        "min",
        "max",
        "grupo",
        "turnos"
    )


def group_alerts_into_storms(
    samples: DataFrame, specs: Specs, rules: ThresholdRules
) -> DataFrame:
    """Assign each node hour with a breach to an alert storm, identified by the storm's first alert.

    Storms are connected components. A node's consecutive alert hours are first collapsed into one run (``spell``).
    Runs are connected when nodes in the same group breach the same rule in the same hour. Each such run is linked
    to a single representative, so the edge count is linear rather than quadratic in the number of alerts.
    """
    breaches = rules.check(specs.with_group(samples, default=None)).filter("breach")
    alerts = breaches.groupBy(
        "nodo", "grupo", floor_time("ts", HOUR).alias("hour")
    ).agg(F.collect_set("rule_id").alias("rule_ids"))
    node_window = Window.partitionBy("nodo").orderBy("hour")
    is_run_start = ~seconds_between(F.lag("hour").over(node_window), "hour").eqNullSafe(
        HOUR
    )
    alerts = materialize(
        alerts.withColumn(
            "spell", F.when(is_run_start, F.struct("hour", "nodo"))
        ).withColumn(
            "spell", F.last("spell", ignorenulls=True).over(so_far(node_window))
        )
    )

    join_keys = ("hour", "grupo", "rule_id")
    rule_alerts = alerts.filter(F.col("grupo").isNotNull()).withColumn(
        "rule_id", F.explode("rule_ids")
    )
    representatives = Lookup.of(
        rule_alerts.groupBy(*join_keys).agg(F.min("spell").alias("b")),
        *join_keys,
        salts=1
    )
    edges = representatives.attach(rule_alerts, "inner").select(
        F.col("spell").alias("a"), "b"
    )
    alert_components = materialize(
        with_components(alerts.select("nodo", "hour", "spell"), "spell", edges)
    )

    first_alert = F.min(F.struct("hour", "nodo"))
    storms = alert_components.groupBy("component").agg(
        first_alert["hour"].alias("storm_hour"),
        first_alert["nodo"].alias("storm_nodo"),
        F.count("*").alias("storm_alerts"),
        F.count_distinct("nodo").alias("storm_nodes"),
    )
    return (
        Lookup.of(storms, "component")
        .attach(alert_components, "inner")
        .withColumns(
            {"fecha": hour_label("hour"), "storm_fecha": hour_label("storm_hour")}
        )
        .select(
            "nodo", "fecha", "storm_fecha", "storm_nodo", "storm_alerts", "storm_nodes"
        )
    )


def threshold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sustained breach of a rule, with the node's group and the shifts on duty when it began."""
    data = DataFolder(spark, data_dir)
    rules = ThresholdRules(data.read("threshold_rules"))
    series = deduplicate_samples(data.samples(indicators=rules.covering_masks()))
    return find_episodes(series, data.specs(), rules)


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related breaches into alert storms, so that operators see one event instead of hundreds."""
    data = DataFolder(spark, data_dir)
    samples = data.samples()
    return group_alerts_into_storms(
        samples, data.specs(), ThresholdRules(data.read("threshold_rules"))
    )
