"""Tests for benchmark decontamination and exact n-gram matching with the suffix automaton."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shiftmetrics.llm import decontamination, queries
from shiftmetrics.llm.decontamination import decontaminate
from shiftmetrics.llm.suffix_automaton import WindowAutomaton
from tests.compare import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    documents,
    generate_prose,
)

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.integers(0, 2), max_size=14)


@given(
    st.lists(SYMBOLS, max_size=5),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 5),
)
def test_automaton_finds_all_matching_windows_and_item_ids(items, stream, window):
    expected = {
        (start, start + len(shingle), item_id)
        for item_id, item in enumerate(items)
        for shingle in brute_force.make_shingles(item, window)
        for start in range(len(stream))
        if tuple(stream[start : start + len(shingle)]) == shingle
    }
    matches = WindowAutomaton(enumerate(items), window).occurrences(stream)
    assert {
        (start, end, item_id)
        for start, end, item_ids in matches
        for item_id in item_ids
    } == expected


def test_sample_corpus_matches_brute_force_without_shuffle(spark, sample_folder):
    texts, items = (
        read_column_by_id(sample_folder, table) for table in ("documents", "benchmark")
    )
    result = queries.benchmark_contamination(spark, sample_folder)
    assert "Exchange" not in get_physical_plan(result)
    assert collect_by_id(
        result, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == {
        doc_id: (
            len(clean_words) + n_hit,
            n_hit,
            len(item_ids),
            brute_force.digest(item_ids, ","),
            n_hit > 0,
        )
        for doc_id, (clean_words, n_hit, item_ids) in brute_force.find_contamination(
            texts, list(items.items())
        ).items()
    }


@pytest.mark.parametrize("part_bytes", [1 << 20, 200, 80])
def test_handles_short_duplicate_and_null_items_across_chunk_sizes(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "PARTS_PER_SCREEN", 3)
    first = generate_prose(30, 1)
    second = generate_prose(25, 2)
    items = [(9, first), (10, first), (10, second), (3, "It's 12:30"), (4, "one")]
    items += [(5, "?!"), (6, None), (None, "again")]
    texts = [
        *EDGE_CASE_TEXTS,
        first.upper(),
        f"{generate_prose(99_000, 3)} {second} - {first}",
        " ".join(first.split()[:9]),
    ] * 2
    cleaned_df = decontaminate(
        documents(spark, texts),
        spark.createDataFrame(items, ITEM_SCHEMA),
        part_bytes=part_bytes,
    )
    result = collect_by_id(cleaned_df, "clean_text", "n_hit", "item_ids")
    actual = {
        doc_id: (brute_force.plain_words(text), n_hit, item_ids)
        for doc_id, (text, n_hit, item_ids) in result.items()
    }
    assert actual == brute_force.find_contamination(dict(enumerate(texts)), items)


def test_chunked_benchmark_scans_corpus_only_twice(spark, as_if_large):
    items = [(item_id, generate_prose(20, item_id)) for item_id in range(12)]
    texts = [
        *(f"{generate_prose(30, 99)} {text} {items[0][1]}" for _, text in items),
        generate_prose(30, 98),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts).mapInArrow(count_rows, DOCUMENT_SCHEMA)
    result = decontaminate(
        docs, spark.createDataFrame(items, ITEM_SCHEMA), part_bytes=300
    )
    expected = brute_force.find_contamination(dict(enumerate(texts)), items)
    assert collect_by_id(result, "n_hit", "item_ids") == {
        doc_id: (n_hit, item_ids) for doc_id, (_, n_hit, item_ids) in expected.items()
    }
    assert rows_read.value == 2 * len(texts)


def test_removes_matched_spans_and_rejects_mostly_contaminated_documents(spark):
    docs = documents(
        spark,
        [
            "Keep this.\nRed, GREEN blue! And this.",
            "red green blue sky",
            "red green",
            None,
        ],
    )
    result = decontaminate(
        docs, spark.createDataFrame([(1, "red green blue cyan")], ITEM_SCHEMA), window=3
    )
    assert collect_by_id(result, "hit_spans", "clean_text", "kept") == {
        0: ([(2, 5)], "Keep this.\nAnd this.", True),
        1: ([(0, 3)], "sky", False),
        2: ([], "red green", True),
        3: ([], None, True),
    }


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_by_id(
        decontaminate(
            documents(spark, ["a b"]), spark.createDataFrame([], ITEM_SCHEMA)
        ),
        "n_hit",
    ) == {0: 0}
