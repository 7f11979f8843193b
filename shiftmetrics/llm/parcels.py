"""Shuffle integer triples keyed by their first element, packed into blocks of hundreds instead of one row each.

Partitioning directly into millions of hash ranges would put each triple in a block of its own. Instead, the range id is
split into radix digits and each shuffle partitions on one of them: two shuffles cover 67 million ranges.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.batches import coalesce_arrays, map_batches
from shiftmetrics.llm.words import mix64, run_start_mask

MOST_WAYS = 8192

_PACKED_TRIPLES_SCHEMA = "hash_range long, kind int, triples binary"
_TRIPLES_PER_BATCH = 1 << 16

Batches = Iterable[pa.RecordBatch]
# A producer-defined kind tag and a three-column array.
Payload = tuple[int, np.ndarray]


@dataclass(frozen=True)
class HashRanges:
    """``ways ** digits`` hash ranges, whose triples a task processes in chunks of about ``at_once``."""

    ways: int
    digits: int
    at_once: int

    @classmethod
    def at_least(cls, min_ranges: int, at_once: int) -> "HashRanges":
        """Create at least ``min_ranges`` ranges, with as few digits as the maximum fan-out ``MOST_WAYS`` allows."""
        digits = next(n for n in count(1) if MOST_WAYS**n >= min_ranges)
        return cls(ceil(min_ranges ** (1 / digits)), digits, at_once)

    def __len__(self) -> int:
        return self.ways**self.digits

    def deliver(
        self, df: DataFrame, produce: Callable[[Batches], Iterable[Payload]]
    ) -> DataFrame:
        """Apply ``produce`` to each partition of ``df`` and shuffle its output as blocks, sorted for ``gathered``.

        A triple's route depends only on its source partition and key, so it is deterministic across task retries.
        """

        def partition_payloads(batches: Batches) -> Batches:
            source_range = int(
                mix64(np.array([TaskContext.get().partitionId()], np.uint64))[0]
            ) % len(self)
            for kind, triples in produce(batches):
                yield from self._dealt(kind, triples, source_range, digit=0)

        blocks = self._shuffled(df, partition_payloads)
        for digit in range(1, self.digits):
            blocks = self._forwarded(blocks, digit)
        return blocks

    def gathered(
        self, batches: Batches
    ) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
        """Yield each hash range and kind in a partition of blocks, with its triples in chunks."""
        blocks = (block for batch in batches for block in batch.to_pylist())
        for key, group in groupby(
            blocks, lambda block: (block["hash_range"], block["kind"])
        ):
            yield *key, coalesce_arrays(
                (_unpack(block["triples"]) for block in group), self.at_once
            )

    def _forwarded(self, blocks: DataFrame, digit: int) -> DataFrame:
        def repartition_blocks(batches: Batches) -> Batches:
            for source_range, kind, chunks in self.gathered(batches):
                for triples in chunks:
                    yield from self._dealt(kind, triples, source_range, digit)

        return self._shuffled(blocks, repartition_blocks)

    def _shuffled(
        self, df: DataFrame, partition_fn: Callable[[Batches], Batches]
    ) -> DataFrame:
        num_partitions = min(
            len(self), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        blocks = map_batches(df, partition_fn, _PACKED_TRIPLES_SCHEMA).repartitionById(
            num_partitions, (F.col("hash_range") % num_partitions).cast("int")
        )
        return blocks.sortWithinPartitions("hash_range", "kind")

    def _dealt(
        self, kind: int, triples: np.ndarray, source_range: int, digit: int
    ) -> Batches:
        """Pack triples into blocks by target range: ``source_range`` with one digit taken from the key's hash."""
        place_value = self.ways**digit
        other_digits = (
            source_range - source_range // place_value % self.ways * place_value
        )
        digit_values = (
            mix64(triples[:, 0].view(np.uint64))
            // np.uint64(place_value)
            % np.uint64(self.ways)
        )
        digit_values = digit_values.astype(np.min_scalar_type(self.ways))
        order = np.argsort(digit_values, kind="stable")
        for offset in range(0, len(order), _TRIPLES_PER_BATCH):
            indices = order[offset : offset + _TRIPLES_PER_BATCH]
            starts = np.flatnonzero(run_start_mask(digit_values[indices]))
            yield pa.record_batch(
                {
                    "hash_range": other_digits
                    + place_value * digit_values[indices[starts]].astype(np.int64),
                    "kind": np.full(len(starts), kind, np.int32),
                    "triples": [
                        _pack(group)
                        for group in np.split(triples.take(indices, axis=0), starts[1:])
                    ],
                }
            )


def _pack(triples: np.ndarray) -> bytes:
    """Serialize triples by byte plane, so that shuffle compression removes the planes that are constant."""
    return np.ascontiguousarray(triples).view(np.uint8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(24, -1).T.copy().view(np.int64)
