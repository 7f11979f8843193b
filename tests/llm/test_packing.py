"""Tests that sequence packing includes every token exactly once and uses a near-minimal number of sequences."""

import os
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftmetrics.llm import queries, tokens
from shiftmetrics.llm.packing import assemble_sequences, salt_counts_by_length, pack
from shiftmetrics.llm.packing_plan import pack_best_fit_decreasing, plan_sequences
from shiftmetrics.llm.tokens import ID_TYPE, CachingEncoder, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_prose,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"
HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=12)


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def count_sequences(patterns) -> int:
    return sum(pattern.sequences for pattern in patterns)


def get_sequence_lengths(rows, capacity: int) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@given(HISTOGRAMS)
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern in plan_sequences(histogram, 30):
        assert (
            0 <= pattern.room == 30 - sum(pattern.copies.elements()) < 30
            and pattern.sequences > 0
        )
        assigned_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.copies.items()
            }
        )
    assert assigned_counts == histogram


@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    remaining_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        remaining_capacities.append(30)
        remaining_capacities[
            remaining_capacities.index(
                min(free for free in remaining_capacities if free >= length)
            )
        ] -= length
    actual = [
        pattern.room
        for pattern in pack_best_fit_decreasing(histogram, 30)
        for _ in range(pattern.sequences)
    ]
    assert sorted(actual) == sorted(free for free in remaining_capacities if free < 30)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    histogram = {5: 1, 4: 2, 3: 1, 2: 2}
    assert (
        count_sequences(pack_best_fit_decreasing(histogram, 10)),
        count_sequences(plan_sequences(histogram, 10)),
    ) == (3, 2)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 500_000).astype(int) % 2048 + 1
    histogram = {
        length: count * 100_003 for length, count in Counter(lengths.tolist()).items()
    }
    patterns = plan_sequences(histogram, 2048)
    assert len(patterns) < 4 * 2048
    assert (
        count_sequences(patterns)
        < 1.0001 * sum(length * count for length, count in histogram.items()) / 2048
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 40)
    monkeypatch.setattr(tokens, "_SLOTS", 16)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = CachingEncoder(tokenizer.to_str())
    for text in [
        *EDGE_CASE_TEXTS[1:],
        generate_prose(900, 1),
        "\u00a0 \u2009 e \u0301 ΟΔΟΣ İ",
        *EDGE_CASE_TEXTS[1:],
    ]:
        assert np.frombuffer(
            encoder.encode([text.encode()])[0], ID_TYPE
        ).tolist() == ids_of(tokenizer, text)


def test_encoder_matches_tokenizer_with_cache_collisions(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 64)
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    encoder = CachingEncoder(tokenizer.to_str())
    for seed in range(5):
        texts = [generate_prose(300, seed), "", "\u00a0", generate_prose(300, seed + 1)]
        encoded = encoder.encode([text.encode() for text in texts])
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == [
            ids_of(tokenizer, text) for text in texts
        ]


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, sample_folder):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    expected = []
    for doc_id, text in read_column_by_id(sample_folder, "documents").items():
        ids = np.array([*ids_of(tokenizer, text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    rows = queries.sequence_packing(spark, sample_folder).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        len(get_sequence_lengths(rows, 2048))
        <= ceil(sum(row.length for row in rows) / 2048) + 1
    )


def test_document_tokens_round_trip_through_assembled_sequences(spark, as_if_large):
    texts = [*EDGE_CASE_TEXTS, generate_prose(3000, 1)]
    tokenizer_file = queries.default_tokenizer_file()
    packed_df = pack(
        tokenize_into_pieces(documents(spark, texts), tokenizer_file, capacity=64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert restored == {
        doc_id: [*ids_of(tokenizer, text), 0] for doc_id, text in enumerate(texts)
    }


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 4)] * 5 + [(None, 0, 6)] * 5 + [(n, 0, 10) for n in range(3000)],
        PIECE_SCHEMA,
    )
    assert get_sequence_lengths(pack(pieces, 10).collect(), 10) == [10] * 3005


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(spark.createDataFrame([(1, 0, length)], PIECE_SCHEMA), 10)


@pytest.mark.parametrize("full_pieces", [10**4, 10**7, 10**10])
def test_salting_bounds_group_size_for_skewed_lengths(full_pieces):
    salt_counts = salt_counts_by_length({8: full_pieces, 3: 1}, capacity=8)
    assert (
        salt_counts[:8] == [1] * 8
        and salt_counts[8] > 1000
        and full_pieces / salt_counts[8] <= 10_000
    )
