"""Tests that vectorized word tokenization matches the regex reference implementation."""

from hypothesis import given
from hypothesis import strategies as st

from shiftmetrics.llm.words import ALPHANUMERIC, PRESERVE_CASE, Words, merge_spans
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXTS = st.lists(
    st.text("aAb. \n\x00é", max_size=60) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    max_size=6,
)


def assert_one_to_one(codes, values):
    assert (
        len(set(codes)) == len(set(values)) == len(set(zip(codes, values, strict=True)))
    )


@given(TEXTS)
def test_hashes_and_codes_map_one_to_one_to_words(texts):
    for normalization, tokenize in (
        (PRESERVE_CASE, brute_force.words),
        (ALPHANUMERIC, brute_force.plain_words),
    ):
        words = Words([text.encode() for text in texts], normalization)
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        for codes in (words.hashes, words.codes()):
            assert_one_to_one(
                codes.tolist(), [word for text in texts for word in tokenize(text)]
            )


@given(TEXTS, st.integers(1, 21))
def test_windows_do_not_cross_document_boundaries(texts, width):
    _, hashes = Words([text.encode() for text in texts], PRESERVE_CASE).windows(width)
    expected = [
        window
        for text in texts
        for window in brute_force.windows(brute_force.words(text), width)
    ]
    assert_one_to_one(hashes.tolist(), expected)


def test_single_byte_difference_at_any_position_changes_hash():
    variants = [
        b"x" * position + b"y" + b"x" * (length - position)
        for length in range(40)
        for position in range(length + 1)
    ]
    assert len(set(Words(variants, PRESERVE_CASE).hashes.tolist())) == len(variants)


def test_removing_spans_preserves_remaining_whitespace():
    words = Words([b"ignored", b" a  b\nc d\te f\n"], PRESERVE_CASE)
    assert words.without(1, [(2, 3)]) == b" a  b\nd\te f\n"
    assert words.without(1, [(0, 1), (4, 6)]) == b" b\nc d"
    assert words.without(1, [(0, 6)]) == b""


def test_merges_adjacent_and_nested_spans():
    assert merge_spans([(5, 7), (0, 4), (1, 2), (7, 8)]) == [(0, 4), (5, 8)]
