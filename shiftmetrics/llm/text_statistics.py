"""Per-document text statistics (counts and ratios) used by quality rules and weak labellers."""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.batches import with_computed_columns
from shiftmetrics.llm.words import PRESERVE_CASE, Words, run_start_mask

# Byte values included in each character count. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        code
        for code in range(256)
        if chr(code) not in string.whitespace and code >> 6 != 2
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNTS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
)

RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

_ROW_BITS = np.uint64(16)
_HASH_BITS = np.uint64(48)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns, which are all 0 for null or empty text. Words are split on ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in trigrams that occur more than once. ``n_top_word`` is the frequency of the
    most common word.
    """
    return with_computed_columns(
        docs, _compute_text_counts, ", ".join(f"{name} long" for name in COUNTS)
    )


def ratio(name: str) -> Column:
    """Compute the named ratio in ``RATIOS`` from the statistics columns. The result is 0 for text with no words."""
    numerator, denominator = RATIOS[name]
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def _compute_text_counts(texts: list[bytes]) -> dict:
    words = Words(texts, PRESERVE_CASE)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    ).reshape(-1, 256)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        **{
            name: byte_counts[:, list(codes)].sum(axis=1)
            for name, codes in _COUNTED_BYTES.items()
        },
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": words.sum_by_text(words.in_repeats(3)).astype(np.int64),
        **_compute_word_frequencies(words),
    }


def _compute_word_frequencies(words: Words) -> dict:
    """Compute each text's distinct word count and top word frequency.

    A single sort on a packed (text, word) key covers the whole batch slice, which has fewer than 2**16 texts.
    """
    sorted_keys = np.sort(
        (words.rows.astype(np.uint64) << _HASH_BITS) | (words.hashes >> _ROW_BITS)
    )
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    rows = (sorted_keys[run_starts] >> _HASH_BITS).astype(np.int64)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, rows, np.diff(run_starts, append=len(sorted_keys)))
    return {
        "n_distinct_words": np.bincount(rows, minlength=len(max_counts)),
        "n_top_word": max_counts,
    }
