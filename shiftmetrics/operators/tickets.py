"""Interval operations on incident tickets."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOUR, floor_time, timestamp_literal
from shiftmetrics.operators.ordered import before, so_far

_OPEN_TICKET_END = datetime(9999, 12, 31)
_IS_VALID_PERIOD = "nodo IS NOT NULL AND closed_at > opened_at"


def fill_open_ticket_end(tickets: DataFrame) -> DataFrame:
    """Fill null ``closed_at`` values with a far-future sentinel, so that open tickets count as ongoing incidents."""
    return tickets.withColumn(
        "closed_at", F.coalesce("closed_at", timestamp_literal(_OPEN_TICKET_END))
    )


def with_latest_ticket_end(node_hours: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``troubled_until``: the latest ``closed_at`` among the node's tickets opened by the end of the ``hour``.

    Tickets are pre-aggregated to one row per node and hour, and a running maximum avoids a range join.
    """
    tickets_by_hour = tickets.filter(_IS_VALID_PERIOD).groupBy(
        "nodo", floor_time("opened_at", HOUR).alias("hour")
    )
    return (
        node_hours.withColumn("asked", F.lit(True))
        .join(
            tickets_by_hour.agg(F.max("closed_at").alias("closed_at")),
            ["nodo", "hour"],
            "full",
        )
        .withColumn(
            "troubled_until",
            F.max("closed_at").over(so_far(Window.partitionBy("nodo").orderBy("hour"))),
        )
        .filter("asked")
        .select(*node_hours.columns, "troubled_until")
    )


def with_incident_flag(node_hours: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``incident``: whether the ``hour`` overlaps one of the node's tickets with ``closed_at > opened_at``."""
    has_incident = F.expr("coalesce(troubled_until > hour, false) AS incident")
    return with_latest_ticket_end(node_hours, tickets).select(
        *node_hours.columns, has_incident
    )


def merge_overlapping_tickets(tickets: DataFrame) -> DataFrame:
    """Merge the overlapping tickets of each ``nodo`` into one row per incident.

    Each row has ``opened_at``, ``closed_at`` (null while open) and the number of merged ``tickets``.
    """
    node_window = Window.partitionBy("nodo").orderBy("opened_at")
    is_new_incident = F.coalesce(
        F.col("opened_at") >= F.max("closed_at").over(before(node_window)), F.lit(True)
    )
    return (
        fill_open_ticket_end(tickets)
        .filter(_IS_VALID_PERIOD)
        .groupBy("nodo", "opened_at")
        .agg(F.max("closed_at").alias("closed_at"), F.count("*").alias("tickets"))
        .withColumn("begins_at", F.when(is_new_incident, F.col("opened_at")))
        .withColumn("opened_at", F.max("begins_at").over(so_far(node_window)))
        .groupBy("nodo", "opened_at")
        .agg(
            F.nullif(F.max("closed_at"), timestamp_literal(_OPEN_TICKET_END)).alias(
                "closed_at"
            ),
            F.sum("tickets").alias("tickets"),
        )
    )
