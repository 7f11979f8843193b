"""Operational scorecards: alert rule precision and recall, and incident response per shift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import (
    HOUR,
    MINUTE,
    HOURS_PER_WEEK,
    add_seconds,
    floor_time,
    seconds_between,
    week_hour,
)
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.ordered import so_far
from shiftmetrics.operators.rules import ThresholdRules
from shiftmetrics.operators.series import deduplicate_samples
from shiftmetrics.operators.tickets import (
    fill_open_ticket_end,
    merge_overlapping_tickets,
    with_latest_ticket_end,
)
from shiftmetrics.plans.alerts.thresholds import find_episodes
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize

_RULE_NODE_HOUR_KEY = ["rule_id", "nodo", "hour"]


def score_rules(
    samples: DataFrame,
    specs: Specs,
    threshold_rules: DataFrame,
    tickets: DataFrame,
    min_precision: float = 0.5,
) -> DataFrame:
    """Backtest each alert rule, using the tickets (including open ones) as ground truth.

    An alert is an episode: at least ``hits`` consecutive breaches of a rule. ``precision`` is the fraction of ``episodes``
    that share a clock hour with a ticket for their node. ``recall`` is the fraction of ``incident_hours`` (node hours
    evaluated by the rule that overlap a ticket) that overlap an episode. The ``rating`` is unused, quiet, noisy or useful.
    """
    series = materialize(deduplicate_samples(samples))
    rules = ThresholdRules(threshold_rules)
    episodes = materialize(
        find_episodes(series, specs, rules).select(
            "rule_id", "nodo", "first_ts", "last_ts"
        )
    )
    evaluated_hours = rules.check(specs.with_group(series)).select(
        "rule_id", "nodo", floor_time("ts", HOUR).alias("hour")
    )
    evaluated_hours = materialize(
        with_latest_ticket_end(
            evaluated_hours.distinct(), fill_open_ticket_end(tickets)
        )
    )
    rating = (
        F.when(F.col("watched_hours") == 0, "unused")
        .when(F.col("episodes") == 0, "quiet")
        .when(F.col("precision") < min_precision, "noisy")
        .otherwise("useful")
    )
    return (
        threshold_rules.select("rule_id")
        .join(_compute_recall(episodes, evaluated_hours), "rule_id", "left")
        .join(_compute_precision(episodes, evaluated_hours), "rule_id", "left")
        .fillna(0, ["watched_hours", "incident_hours", "episodes"])
        .withColumn("rating", rating)
    )


def _compute_precision(episodes: DataFrame, evaluated_hours: DataFrame) -> DataFrame:
    episode_ends = episodes.withColumn("hour", floor_time("last_ts", HOUR)).join(
        evaluated_hours.hint("merge"), _RULE_NODE_HOUR_KEY
    )
    true_positives = F.count_if(F.col("troubled_until") > floor_time("first_ts", HOUR))
    return episode_ends.groupBy("rule_id").agg(
        F.count("*").alias("episodes"),
        (true_positives / F.count("*")).alias("precision"),
    )


def _compute_recall(episodes: DataFrame, evaluated_hours: DataFrame) -> DataFrame:
    by_start_hour = episodes.groupBy(
        "rule_id", "nodo", floor_time("first_ts", HOUR).alias("hour")
    )
    alerting_until = F.max("last_ts").over(
        so_far(Window.partitionBy("rule_id", "nodo").orderBy("hour"))
    )
    has_incident = F.col("troubled_until") > F.col("hour")
    return (
        evaluated_hours.join(
            by_start_hour.agg(F.max("last_ts").alias("last_ts")).hint("merge"),
            _RULE_NODE_HOUR_KEY,
            "left",
        )
        .withColumn("alerting", alerting_until >= F.col("hour"))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("watched_hours"),
            F.count_if(has_incident).alias("incident_hours"),
            F.try_divide(
                F.count_if(has_incident & F.col("alerting")), F.count_if(has_incident)
            ).alias("recall"),
        )
    )


def summarise_responses(tickets: DataFrame, specs: Specs) -> DataFrame:
    """Aggregate incident counts and resolution times by group and by the shift on duty when each incident opened.

    An incident is ``handed_over`` if it continued past the end of that shift. One that is ``still_open`` is treated as
    lasting until the latest timestamp in any ticket.
    """
    latest_micros = (
        tickets.agg(F.max(F.unix_micros(F.greatest("opened_at", "closed_at")))).first()[
            0
        ]
        or 0
    )
    incidents = specs.label(
        merge_overlapping_tickets(tickets), at="opened_at"
    ).withColumn("week_hour", week_hour("opened_at"))
    shift_end = add_seconds(floor_time("opened_at", HOUR), F.col("hours_left") * HOUR)
    duration_minutes = seconds_between("opened_at", "closed_at") / MINUTE
    return (
        _build_remaining_hours_lookup(tickets.sparkSession, specs)
        .attach(incidents)
        .groupBy("turno", "grupo")
        .agg(
            F.count("*").alias("incidents"),
            F.sum("tickets").alias("tickets"),
            F.count_if(F.col("closed_at").isNull()).alias("still_open"),
            F.count_if(
                F.coalesce("closed_at", F.timestamp_micros(F.lit(latest_micros)))
                > shift_end
            ).alias("handed_over"),
            F.avg(duration_minutes).alias("mean_minutes"),
            F.max(duration_minutes).alias("longest_minutes"),
        )
    )


def _build_remaining_hours_lookup(spark: SparkSession, specs: Specs) -> Lookup:
    """Map each shift and on-duty week hour to the hours left in the shift, or null if it is always on duty."""
    week_hours = spark.range(HOURS_PER_WEEK).select(
        F.timestamp_seconds(F.col("id") * HOUR).alias("hour")
    )
    shifts = (
        specs.per_shift(week_hours, at="hour")
        .groupBy("turno")
        .agg(F.collect_set(week_hour("hour")).alias("duty"))
    )
    off_duty_offsets = f"filter(sequence(1, {HOURS_PER_WEEK}), n -> NOT array_contains(duty, (week_hour + n) % {HOURS_PER_WEEK}))"
    shift_hours = shifts.withColumn("week_hour", F.explode("duty")).withColumn(
        "hours_left", F.array_min(F.expr(off_duty_offsets))
    )
    return Lookup.of(shift_hours.drop("duty"), "turno", "week_hour")


def alert_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each alert rule against the filed tickets, to find rules that match nothing or raise false positives."""
    data = DataFolder(spark, data_dir)
    return score_rules(
        data.samples(),
        data.specs(),
        data.read("threshold_rules"),
        data.read("incident_tickets"),
    )


def shift_incident_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident counts, durations and handovers per shift and group."""
    data = DataFolder(spark, data_dir)
    return summarise_responses(data.read("incident_tickets"), data.specs())
