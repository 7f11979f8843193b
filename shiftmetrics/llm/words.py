"""Vectorised word splitting for batches of texts, using NumPy arrays of offsets and 64-bit hashes."""

import string
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A half-open range ``[start, end)`` of 0-based word offsets within a text.
Span = tuple[int, int]
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(_SPACE if chr(code) in separators else code for code in range(256))
    return table.lower() if fold_case else table


PRESERVE_CASE = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)


class Words:
    """Words of a batch of UTF-8 texts, indexed consecutively. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.texts = texts
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
        )
        is_space = self.data == _SPACE
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, stable across processes. Vectorised over all words, eight bytes at a time."""
        lengths = self.ends - self.starts
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            mix64(lengths.view(np.uint64))
            ^ (chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Two codes are equal if and only if the words are equal."""
        offsets = pa.py_buffer(
            np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        )
        word_bytes = pa.py_buffer(self.data.tobytes().translate(None, b" "))
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, word_bytes]
        )
        return words.dictionary_encode().indices.to_numpy()

    def spellings(self, indices: np.ndarray) -> list[bytes]:
        """Return the words at the given indices."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every sliding window of ``width`` words within a single text."""
        hashes, hashed_width = self.hashes, 1
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            hashes = mix64(hashes[:-step]) + hashes[step:]
            hashed_width = hashed_width + step
        window_starts = np.flatnonzero(
            self.rows[: len(hashes)] == self.rows[width - 1 :]
        )
        return window_starts, hashes[window_starts]

    def in_repeats(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a window that occurs more than once in the same text."""
        window_starts, hashes = self.windows(width)
        window_starts = window_starts[
            repeated(salt_hashes(hashes, self.rows[window_starts]))
        ]
        mask = np.zeros(len(self), bool)
        for offset in range(width):
            mask[window_starts + offset] = True
        return mask

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text, returning floats."""
        return np.bincount(self.rows, values, len(self.counts)).astype(np.float64)

    def excerpt(self, row: int, start: int, end: int) -> bytes:
        """Return the original text of words ``[start, end)``, including trailing separators.

        Either offset may be past the end of the text.
        """
        return self.texts[row][self._place(row, start) : self._place(row, end)]

    def without(self, row: int, spans: Sequence[Span]) -> bytes:
        """Return the original text with the sorted, disjoint ``spans`` and their trailing separators removed."""
        offsets = [
            0,
            *(self._place(row, word_index) for span in spans for word_index in span),
            len(self.texts[row]),
        ]
        parts = [
            self.texts[row][start:end]
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        return b"".join(parts) if parts[-1] else b"".join(parts).rstrip()

    def _place(self, row: int, word_index: int) -> int:
        if word_index >= self.counts[row]:
            return len(self.texts[row])
        return self.starts[self.bounds[row] + word_index] - self._text_starts[row]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Salt the hashes so that equal hashes stay equal only if their salts match."""
    return hashes + salts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the values present in ``value_set``. Unlike ``numpy.isin``, this does not sort."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    sorted_values = np.sort(values)
    return is_in(values, sorted_values[~run_start_mask(sorted_values)])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
