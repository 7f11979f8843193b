"""Point and bulk lookups by node and time."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import MINUTE, epoch_seconds, floor_time
from shiftmetrics.functions.time_labels import parse_minute_label
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.views import parse_minute_period
from shiftmetrics.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

DEFAULT_NODE = "puerta00"
DEFAULT_TIME = "2025-10-20T22:00"


def format_lookup_summary(minute: str, row_count: int) -> str:
    """Format a speed lookup's time range, in epoch milliseconds, and its row count."""
    from_ms, to_ms = (
        epoch_seconds(bound) * 1000 for bound in parse_minute_period(minute)
    )
    return f"from_ms={from_ms} to_ms={to_ms} rows={row_count}"


def answer_batch_requests(requests: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Return the rows that match any batch request, with the request count and the lowest request ID."""
    request_counts = (
        requests.filter(F.col("layer") == "batch")
        .groupBy("nodo", "fecha")
        .agg(
            F.count("*").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    return Lookup.of(request_counts, "nodo", "fecha").attach(batch_rows, "inner")


def answer_speed_requests(requests: DataFrame, speed_rows: DataFrame) -> DataFrame:
    """Return each speed request's status (invalid, empty or found), range in epoch milliseconds and row count."""
    minute = F.when(F.col("nodo").isNotNull(), parse_minute_label("fecha"))
    speed_requests = requests.filter(F.col("layer") == "speed").select(
        "request_id", "nodo", minute.alias("minute")
    )
    request_keys = Lookup.of(
        speed_requests.select("nodo", "minute").dropna().distinct(), "nodo", "minute"
    )
    matched = request_keys.attach(
        speed_rows.select("nodo", floor_time("fecha", MINUTE).alias("minute")),
        "left_semi",
    )
    results = Lookup.of(
        matched.groupBy("nodo", "minute").count(), "nodo", "minute"
    ).attach(speed_requests)

    is_valid = F.col("minute").isNotNull()
    return results.select(
        "request_id",
        F.when(~is_valid, "invalid")
        .when(F.col("count") > 0, "found")
        .otherwise("empty")
        .alias("status"),
        F.unix_millis("minute").alias("from_ms"),
        (F.unix_millis("minute") + MINUTE * 1000).alias("to_ms"),
        F.when(is_valid, F.coalesce("count", F.lit(0))).alias("row_count"),
    )


def batch_view_lookup(
    spark: SparkSession,
    data_dir: str,
    node: str = DEFAULT_NODE,
    hour: str = DEFAULT_TIME,
) -> DataFrame:
    """Return the hourly statistics for one node and hour, exactly as stored."""
    return DataFolder(spark, data_dir).batch_view().lookup(node, hour)


def speed_view_lookup(
    spark: SparkSession,
    data_dir: str,
    node: str = DEFAULT_NODE,
    minute: str = DEFAULT_TIME,
) -> DataFrame:
    """Return the samples for one node and minute, exactly as stored, and log the row count."""
    rows = DataFolder(spark, data_dir).speed_view().lookup(node, minute)
    if log.isEnabledFor(logging.INFO):
        rows, metrics = materialize_with_metrics(rows, found=F.count("*"))
        log.info(format_lookup_summary(minute, metrics["found"]))
    return rows


def batch_lookups_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all node-and-hour lookup requests in a single scan of the batch view."""
    data = DataFolder(spark, data_dir)
    return answer_batch_requests(data.read("lookup_requests"), data.read("batch_store"))


def speed_lookups_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all node-and-minute lookup requests and count the matching speed rows for each."""
    data = DataFolder(spark, data_dir)
    return answer_speed_requests(data.read("lookup_requests"), data.read("speed_store"))
