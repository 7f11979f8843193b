"""Tests that Lempel-Ziv substring deduplication removes exactly the words covered by previously seen windows."""

import random

import pytest

from shiftmetrics.llm import parcels, queries, window_index
from shiftmetrics.llm.substring_dedup import remove_repeated_passages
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


def assert_matches_brute_force(spark, texts, window, **kwargs):
    shuffled_df = documents(spark, texts).repartition(5, "text")
    result = collect_by_id(
        remove_repeated_passages(shuffled_df, window=window, **kwargs),
        "n_words",
        "n_removed",
        "clean_text",
    )
    for doc_id, expected_words in brute_force.deduplicate_words(
        dict(enumerate(texts)), window
    ).items():
        n_words, n_removed, clean_text = result[doc_id]
        assert (brute_force.words(clean_text), n_words - n_removed) == (
            expected_words,
            len(expected_words),
        )
        assert n_removed or clean_text == texts[doc_id]


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    texts = read_column_by_id(sample_folder, "documents")
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    assert collect_by_id(
        queries.repeated_passages(spark, sample_folder),
        "n_words",
        "n_removed",
        "kept_sha256",
    ) == {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(expected_words),
            brute_force.digest(expected_words, " "),
        )
        for doc_id, expected_words in brute_force.deduplicate_words(texts).items()
    }


@pytest.mark.parametrize("most_ways", [3, parcels.MOST_WAYS])
def test_handles_overlapping_and_cross_block_factors_from_small_alphabet(
    spark, as_if_large, monkeypatch, most_ways
):
    monkeypatch.setattr(parcels, "MOST_WAYS", most_ways)
    monkeypatch.setattr(window_index, "ENTRIES_AT_ONCE", 50)
    monkeypatch.setattr(window_index, "TEXT_BYTES_PER_RANGE", 2000)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(150)]
    assert_matches_brute_force(spark, texts, window=9, block_words=7)


def test_reference_links_are_independent_of_row_order(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr(window_index, "ENTRIES_AT_ONCE", 10)
    rows = [(doc_id, generate_prose(30, 1)) for doc_id in range(20)]
    original_links, reordered_links = (
        window_index.find_reference_links(
            spark.createDataFrame(input_rows, DOCUMENT_SCHEMA).coalesce(1),
            window=20,
            block_words=256,
        )
        for input_rows in (rows, random.Random(0).sample(rows, len(rows)))
    )
    assert sorted(original_links.collect()) == sorted(reordered_links.collect())


def test_handles_duplicates_edge_cases_and_long_texts(spark):
    long_text = generate_prose(200_000, 1)
    passage = generate_prose(20, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 500, 3),
        *EDGE_CASE_TEXTS,
        *(f"{generate_prose(9, n)} {passage}" for n in range(200)),
    ]
    assert_matches_brute_force(spark, texts, window=20)


def test_detects_window_spanning_factor_boundary(spark):
    docs = documents(spark, ["a b c d", "c d e", "a b c d e f\ng"])
    result = collect_by_id(
        remove_repeated_passages(docs, window=3), "removed_spans", "clean_text"
    )
    assert result == {0: ([], "a b c d"), 1: ([], "c d e"), 2: ([(0, 5)], "f\ng")}


def test_rows_with_equal_or_null_ids_are_not_deduplicated_against_each_other(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (None, "a b x a b"),
        (2, "c d e"),
        (2, "c d e"),
        (-4, "d e"),
    ]
    cleaned_df = remove_repeated_passages(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), window=2
    )
    assert sorted(row.clean_text for row in cleaned_df.collect()) == [
        "",
        "",
        "a b",
        "a b",
        "a b x",
        "c d",
        "d e",
    ]
