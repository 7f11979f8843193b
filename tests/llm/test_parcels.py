"""Tests that triples are hash-partitioned by their first element and shuffled in full batches at any partition count."""

import numpy as np
import pytest

from shiftmetrics.llm.parcels import MOST_WAYS, HashRanges

ROWS, KEYS = 40_000, 10_000


def collect_delivered_triples(
    spark, ranges: HashRanges
) -> tuple[int, list[tuple[int, np.ndarray]]]:
    """Shuffle generated triples and return the number of batches received and the triples in each hash range."""

    def generate_triples(batches):
        for batch in batches:
            for ids in np.array_split(batch["id"].to_numpy(), 10):
                yield 0, np.column_stack([ids % KEYS, ids, -ids])

    shuffled = ranges.deliver(
        spark.range(ROWS, numPartitions=8), generate_triples
    ).toArrow()
    return len(shuffled), [
        (range_id, np.concatenate(list(chunks)))
        for range_id, _, chunks in ranges.gathered(shuffled.to_batches())
    ]


@pytest.mark.parametrize(("ways", "digits"), [(1, 1), (300, 1), (16, 2), (5, 3)])
def test_shuffle_delivers_triples_exactly_once_and_colocates_keys(spark, ways, digits):
    _, partitions = collect_delivered_triples(
        spark, HashRanges(ways, digits, at_once=1000)
    )
    assert sorted(range_id for range_id, _ in partitions) == list(range(ways**digits))
    assert sum(len(set(triples[:, 0])) for _, triples in partitions) == KEYS
    actual = np.concatenate([triples for _, triples in partitions]).tolist()
    assert sorted(actual) == sorted([n % KEYS, n, -n] for n in range(ROWS))


def test_two_stage_shuffle_reduces_batch_fragmentation(spark):
    (one_stage_count, _), (two_stage_count, _) = (
        collect_delivered_triples(spark, HashRanges(*shape, at_once=1000))
        for shape in ((400, 1), (20, 2))
    )
    assert 5 * two_stage_count < one_stage_count


@pytest.mark.parametrize(
    ("wanted", "digits"), [(1, 1), (MOST_WAYS, 1), (MOST_WAYS + 1, 2), (25_000_000, 2)]
)
def test_uses_minimum_number_of_shuffle_stages(wanted, digits):
    ranges = HashRanges.at_least(wanted, at_once=1)
    assert (
        ranges.digits == digits
        and ranges.ways <= MOST_WAYS
        and wanted <= len(ranges) <= 1.05 * wanted
    )
