"""Delivery checks for the metric topic: missing offsets, late arrivals and duplicate samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.operators.lines import missed_cutoff, parse_lines
from shiftmetrics.operators.quantiles import rank_values, value_at
from shiftmetrics.schemas import MESSAGE_ORDER, SERIES_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize

# If event time exceeds arrival time by more than this, the sender's clock is considered to be ahead.
MAX_CLOCK_AHEAD_MS = 60_000

_PARTITION_AGGREGATES = {
    "messages": F.sum,
    "payload_bytes": F.sum,
    "bad_lines": F.sum,
    "first_offset": F.min,
    "last_offset": F.max,
    "offsets": F.sum,
    "neighbours": F.sum,
}


def audit_partitions(metric_messages: DataFrame) -> DataFrame:
    """Compute volume, malformed lines, offset gaps and share of messages for each topic partition.

    Gaps are counted without sorting: offsets are packed into 64-bit bitmap words before the shuffle.
    For n distinct offsets, the gap count is n - 1 minus the number of adjacent pairs of set bits.
    """
    bits = F.col("bits")
    bitmap_words = (
        parse_lines(metric_messages)
        .groupBy("msg_partition", F.shiftright("msg_offset", 6).alias("word"))
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias(
                "payload_bytes"
            ),
            F.count_if(~F.col("is_sample")).alias("bad_lines"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.bit_or(F.expr("shiftleft(1L, CAST(msg_offset & 63 AS INT))")).alias(
                "bits"
            ),
        )
        .withColumns(
            {
                "offsets": F.bit_count(bits),
                "neighbours": F.bit_count(bits.bitwiseAND(F.shiftleft(bits, 1))),
            }
        )
    )
    # Carry a set high bit into the next word; if that word's low bit is set, they form one more adjacent pair.
    carries = F.when(bits < 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    is_original = F.col("carry") == 0
    merged_words = (
        bitmap_words.withColumn("carry", F.explode(carries))
        .groupBy("msg_partition", F.col("word") + F.col("carry"))
        .agg(
            *(
                F.max(F.when(is_original, F.col(name))).alias(name)
                for name in _PARTITION_AGGREGATES
            ),
            (
                F.bool_or(~is_original)
                & F.bool_or(is_original & (bits.bitwiseAND(1) == 1))
            ).alias("joins_previous"),
        )
        .withColumn(
            "neighbours", F.col("neighbours") + F.col("joins_previous").cast("int")
        )
    )
    partition_stats = materialize(
        merged_words.groupBy("msg_partition").agg(
            *(
                agg_fn(name).alias(name)
                for name, agg_fn in _PARTITION_AGGREGATES.items()
            )
        )
    )
    return partition_stats.withColumns(
        {
            "gaps": F.col("offsets") - 1 - F.col("neighbours"),
            "missing_offsets": F.col("last_offset")
            - F.col("first_offset")
            + 1
            - F.col("offsets"),
            "share": F.col("messages")
            / partition_stats.agg(F.sum("messages")).scalar(),
        }
    ).drop("offsets", "neighbours")


def measure_delays(samples: DataFrame) -> DataFrame:
    """Compute exact ingestion delay percentiles per node, and count samples that arrive early or miss the cutoff."""
    delays = samples.withColumn(
        "delay", F.unix_millis("msg_time") - F.unix_millis("ts")
    )
    ranked = rank_values(
        delays, ["nodo"], ["delay"], F.count_if(missed_cutoff()).alias("missed")
    )
    return ranked.groupBy("nodo").agg(
        F.sum("weight").alias("samples"),
        _delay_percentile(50).alias("p50_delay_ms"),
        _delay_percentile(99).alias("p99_delay_ms"),
        F.max("delay").alias("max_delay_ms"),
        F.sum(
            F.when(F.col("delay") < -MAX_CLOCK_AHEAD_MS, F.col("weight")).otherwise(0)
        ).alias("ahead"),
        F.sum("missed").alias("missed_cutoff"),
    )


def find_duplicate_samples(samples: DataFrame) -> DataFrame:
    """Find duplicates by series and timestamp, flagging those with differing values as ``conflicting``."""
    message_order = F.struct(*MESSAGE_ORDER)
    is_partially_null = F.count("valor").between(1, F.count("*") - 1)
    return (
        samples.groupBy("ts", *SERIES_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min_by("valor", message_order).alias("first_valor"),
            F.max_by("valor", message_order).alias("last_valor"),
            (is_partially_null | ~F.min("valor").eqNullSafe(F.max("valor"))).alias(
                "conflicting"
            ),
        )
        .filter(F.col("copies") > 1)
        .select(*SERIES_KEY, "ts", "copies", "first_valor", "last_valor", "conflicting")
    )


def _delay_percentile(percent: int) -> Column:
    """Return the nearest-rank delay percentile, using integer ceiling division to keep the rank exact."""
    return value_at("delay", F.expr(f"(total * {percent} + 99) DIV 100"))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the metric topic for volume, skew, offset gaps and malformed lines."""
    return audit_partitions(DataFolder(spark, data_dir).read("metric_messages"))


def ingest_delay_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each node's ingestion delay, samples that miss the nightly run, and future-dated samples."""
    return measure_delays(DataFolder(spark, data_dir).samples())


def repeated_samples_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate samples that inflate the batch counts, distinguishing exact duplicates from conflicts."""
    return find_duplicate_samples(DataFolder(spark, data_dir).samples())
