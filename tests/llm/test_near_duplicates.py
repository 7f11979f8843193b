"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from shiftmetrics.llm import queries
from shiftmetrics.llm.minhash import CirculantMinHash
from shiftmetrics.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    documents,
    replace_random_words,
    generate_prose,
)

COLUMNS = ("n_shingles", "component_id", "kept")


def make_single_bucket_minhash() -> CirculantMinHash:
    """Return a MinHash that maps all sets to one bucket, so the exact filter must find pairs the pivot misses."""

    class SingleBucketMinHash(CirculantMinHash):
        def buckets(self, shingle_sets):
            return np.zeros((len(shingle_sets), 1), np.int64)

    return SingleBucketMinHash()


def make_overlapping_texts() -> list[str | None]:
    """Build near-threshold variants, chained excerpts, unrelated texts sharing a passage, and edge cases."""
    base = generate_prose(120, 1)
    source_words = generate_prose(600, 2).split()
    passage = generate_prose(60, 3)
    texts = [replace_random_words(base, seed % 6, seed) for seed in range(90)]
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 500, 12)
    ]
    texts += [f"{generate_prose(size, size)} {passage}" for size in range(1, 40)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base.upper(),
        "a b c d",
        "A  B\nC D",
        "a b c",
        "a b c d e",
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    expected = brute_force.near_duplicates(
        read_column_by_id(sample_folder, "documents")
    )
    assert (
        collect_by_id(queries.near_duplicates(spark, sample_folder), *COLUMNS)
        == expected
    )


@pytest.mark.parametrize("minhash", [CirculantMinHash(), make_single_bucket_minhash()])
def test_groups_match_brute_force_for_overlapping_texts(spark, as_if_large, minhash):
    texts = make_overlapping_texts()
    groups = near_duplicate_groups(documents(spark, texts), minhash=minhash)
    assert collect_by_id(groups, *COLUMNS) == brute_force.near_duplicates(
        dict(enumerate(texts))
    )


def test_jaccard_threshold_of_75_percent_is_inclusive(spark):
    first, second = ([f"{letter}{n}" for n in range(104)] for letter in "ab")
    docs = documents(
        spark, [" ".join(words) for words in (first, first[:79], second, second[:78])]
    )
    assert collect_by_id(near_duplicate_groups(docs), "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_preserves_null_ids_and_keeps_or_drops_rows_per_id(spark):
    text = generate_prose(80, 1)
    other_text = generate_prose(80, 2)
    docs = spark.createDataFrame(
        [
            (1, text),
            (1, text),
            (None, text),
            (5, text),
            (5, other_text),
            (7, other_text),
        ],
        DOCUMENT_SCHEMA,
    )
    assert sorted(drop_near_duplicates(docs).collect(), key=str) == [
        (1, text),
        (1, text),
        (None, text),
    ]


def test_rejects_threshold_with_insufficient_lsh_recall(spark):
    with pytest.raises(ValueError, match="30 percent"):
        near_duplicate_groups(documents(spark, []), percent=30)


def test_signatures_estimate_jaccard_and_pairs_at_threshold_share_a_bucket():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(500):
        shingles = rng.integers(1 << 63, size=400, dtype=np.uint64)
        left = np.sort(shingles[:350])
        right = np.sort(shingles[50:])
        estimates.append(np.mean(minhash.signature(left) == minhash.signature(right)))
        assert np.equal(*minhash.buckets([left, right])).any()
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.var(estimates) < 1.2 * 0.75 * 0.25 / 160


@pytest.mark.parametrize("size", [1, 40, 3000])
def test_signature_selects_minimum_shingle_under_each_shifted_permutation(size):
    universe, rng = 1000, np.random.default_rng(0)
    initial_perm, circulant_perm = (
        rng.permutation(universe).tolist() for _ in range(2)
    )
    shingles = np.sort(rng.integers(1 << 64, size=size, dtype=np.uint64))
    positions = {
        shingle: initial_perm[(shingle >> 32) * universe >> 32]
        for shingle in shingles.tolist()
    }
    expected = [
        min(
            (circulant_perm[(pos + shift) % universe], s)
            for s, pos in positions.items()
        )[1]
        for shift in range(160)
    ]
    assert CirculantMinHash(universe=universe).signature(shingles).tolist() == expected


def test_large_disjoint_sets_have_no_bucket_collisions():
    rng = np.random.default_rng(0)
    shingle_sets = [
        np.sort(rng.integers(1 << 64, size=200_000, dtype=np.uint64)) for _ in range(60)
    ]
    buckets = CirculantMinHash().buckets(shingle_sets)
    assert len(np.unique(buckets)) == buckets.size
