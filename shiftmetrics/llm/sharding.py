"""Partition a corpus into shards of nearly equal byte size using histogram sort (Kale and Krishnan, ICPP 1993).

The sort key is a hash of the text followed by a hash of the id. That randomizes the order, keeps identical texts
adjacent, and still lets a huge group of duplicates be split. Probes between keys are refined against exact byte counts
from a table of keys and sizes; the documents themselves are shuffled once. Only built-in functions process the rows.
"""

from bisect import bisect_right
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.llm.frames import (
    passthrough_struct,
    array_literal,
    checkpoint_with_metrics,
)

_TEXT_BITS, _ID_BITS = 32, 24
_RECORD_HEADER_BYTES = 8
# A pass returns at most this many counts, or two for each unresolved split point if that is more.
_PROBES_PER_PASS = 4096
_OUTPUT_COLUMNS = ("size", "shard", "slot")


class Probe(NamedTuple):
    """A candidate split point between keys, with the exact byte and row counts below it."""

    key: int
    size: int
    rows: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    tolerance: float = 0.001,
    task_bytes: int = 256 << 20
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 8), ``shard`` and ``slot`` (the 0-based position in the shard).

    Each shard boundary deviates from its ideal position by at most ``tolerance`` times the mean shard size, or half
    the largest document if that is more. Identical texts share a shard unless their total size exceeds that document's.
    A shard is sorted in ranges of about ``task_bytes`` at most, so there may be far more tasks than shards.

    A null text has size 8, and a null id is treated like any other. Rows with the same id and text share a shard and get
    adjacent slots. With fewer documents than shards, some shards stay empty.
    """
    size = (
        F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + _RECORD_HEADER_BYTES
    ).alias("size")
    sort_key = F.shiftleft(_hash_bits("text", _TEXT_BITS), _ID_BITS) + _hash_bits(
        "doc_id", _ID_BITS
    )
    keyed_docs = docs.select(
        passthrough_struct(docs, _OUTPUT_COLUMNS), sort_key.alias("key"), size
    )
    shard_starts, range_starts = _plan_boundaries(
        keyed_docs.select("key", "size"), num_shards, tolerance, task_bytes
    )

    shard_by_range = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows - shard_starts[shard].rows
        for start, shard in zip(range_starts, shard_by_range)
    ]
    rank_in_range = F.row_number().over(
        Window.partitionBy("range").orderBy("key", "row.doc_id")
    )
    return (
        keyed_docs.withColumn(
            "range",
            _find_range_index(F.col("key"), [start.key for start in range_starts]),
        )
        .repartitionById(len(range_starts), "range")
        .withColumn("shard", array_literal(shard_by_range)[F.col("range")].cast("int"))
        .withColumn(
            "slot", array_literal(slot_offsets)[F.col("range")] + rank_in_range - 1
        )
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory per shard, where file name order matches slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _plan_boundaries(
    sizes: DataFrame, num_shards: int, tolerance: float, task_bytes: int
) -> tuple[list[Probe], list[Probe]]:
    """Return the start boundaries of the shards and of the ranges. Ranges need only be roughly equal in size."""
    sizes, metrics = checkpoint_with_metrics(
        sizes, size=F.sum("size"), largest=F.max("size")
    )
    origin = Probe(0, 0, 0)
    shard_bytes = (metrics["size"] or 0) / num_shards
    if not shard_bytes:
        return [origin], [origin]
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = ceil(max(shard_bytes / task_bytes, num_partitions / num_shards))
    targets = [
        (
            n * shard_bytes / ranges_per_shard,
            (
                shard_bytes / ranges_per_shard / 4
                if n % ranges_per_shard
                else shard_bytes * tolerance
            ),
        )
        for n in range(1, num_shards * ranges_per_shard)
    ]
    starts = [origin, *_find_split_points(sizes, targets, metrics["largest"])]
    return sorted(starts[::ranges_per_shard]), sorted(set(starts))


def _find_split_points(
    sizes: DataFrame, targets: Sequence[tuple[float, float]], max_doc_size: int
) -> list[Probe]:
    """Return the nearest probe to each (byte offset, max error) target once its bucket needn't or can't be split."""
    split_points: dict[int, Probe] = {}
    bits = _TEXT_BITS + _ID_BITS
    buckets = {Probe(0, 0, 0)}
    while len(split_points) < len(targets):
        step = max(1, (_PROBES_PER_PASS // len(buckets)).bit_length() - 1)
        child_bits = max(bits - step, _ID_BITS if bits > _ID_BITS else 0)
        histogram = _compute_histogram(sizes, buckets, bits, child_bits)
        bits = child_bits
        buckets = set()
        for index, (target, max_error) in enumerate(targets):
            if index not in split_points:
                low, high = histogram[
                    bisect_right(histogram, target, key=lambda bucket: bucket[0].size)
                    - 1
                ]
                nearest = low if target - low.size <= high.size - target else high
                keep_group_intact = (
                    bits == _ID_BITS and high.size - low.size <= max_doc_size
                )
                if (
                    abs(nearest.size - target) <= max_error
                    or high.rows - low.rows == 1
                    or keep_group_intact
                    or bits == 0
                ):
                    split_points[index] = nearest
                else:
                    buckets.add(low)
    return [split_points[index] for index in range(len(targets))]


def _compute_histogram(
    sizes: DataFrame, buckets: set[Probe], bits: int, child_bits: int
) -> list[tuple[Probe, Probe]]:
    """Split the buckets of 2**bits keys that start at the probes; return each non-empty child's bounds, in order."""
    running_totals = {bucket.key >> bits: bucket for bucket in buckets}
    bucket_ids = sizes.sparkSession.range(1).select(
        F.explode(array_literal(list(running_totals))).alias("cell")
    )
    matched_sizes = sizes.join(
        F.broadcast(bucket_ids), F.shiftright("key", bits) == F.col("cell"), "left_semi"
    )
    counts = matched_sizes.groupBy(F.shiftright("key", child_bits)).agg(
        F.sum("size"), F.count("*")
    )
    bounds = []
    for child, size, num_rows in sorted(counts.collect()):
        bucket = child >> (bits - child_bits)
        low = running_totals[bucket]._replace(key=child << child_bits)
        running_totals[bucket] = Probe(
            (child + 1) << child_bits, low.size + size, low.rows + num_rows
        )
        bounds.append((low, running_totals[bucket]))
    return bounds


def _find_range_index(key: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the index of the last value that is at most ``key``."""
    steps = F.lit([1 << power for power in reversed(range(len(starts).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(array_literal(starts), index + step) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _hash_bits(column: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - bits)
