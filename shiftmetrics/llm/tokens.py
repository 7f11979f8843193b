"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from shiftmetrics.llm.batches import with_computed_columns, share
from shiftmetrics.llm.words import PRESERVE_CASE, Words

ID_TYPE = np.dtype("<u4")

# Each Python worker caches the token ids of over a million words, using about 60 MB.
_REMEMBERED_IDS, _SLOTS = 6 << 20, 1 << 21
_CACHE_SLOT_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
)
_WORDS_PER_CALL = 256
_WHITESPACE_TEST_TEXT = " One  two,\tthree.\n\n4 's (five)\r\nsix "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (``ID_TYPE`` bytes).

    Each document is encoded as its token ids followed by ``end_id``, and is split only if it exceeds ``capacity``.
    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to exist on the calling machine.

    Null or empty text produces one piece containing only ``end_id``. Rows are tokenized independently, even if their
    ids are null or duplicated.
    """
    encoder = share(
        docs.sparkSession,
        CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    piece_bytes = capacity * ID_TYPE.itemsize

    def tokenize_batch(batch: list[bytes]) -> dict:
        encoded = (ids + eos_bytes for ids in encoder.value.encode(batch))
        return {
            "pieces": [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in encoded
            ]
        }

    pieces = with_computed_columns(
        docs.select("doc_id", "text"), tokenize_batch, "pieces array<binary>"
    )
    return pieces.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {ID_TYPE.itemsize} AS length",
        "ids",
    )


class CachingEncoder:
    """Tokenizer wrapper that returns the same ids, caching them per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return each text's token ids as ``ID_TYPE`` bytes. Invalid UTF-8 is decoded as the replacement character."""
        if self._word_separator is None:
            return [self._ids(text).tobytes() for text in texts]
        words = Words(texts, PRESERVE_CASE)
        ids, offsets = self._memory.ids_of(words, self._encode_words)
        return [
            ids[start:end].tobytes() for start, end in pairwise(offsets[words.bounds])
        ]

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [self._ids(b"\n".join(batch) + b"\n") for batch in batches]
        )
        is_separator = ids == self._word_separator
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    @cached_property
    def _memory(self) -> "_WordMemory":
        return _WordMemory()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_separator(self) -> int | None:
        """The id of an added newline token that separates batched words, or None if whitespace affects tokenization."""
        probe = _WHITESPACE_TEST_TEXT.encode()
        if self._ids(probe).tobytes() != b"".join(
            self._ids(word).tobytes() for word in probe.split()
        ):
            return None
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return self._tokenizer.token_to_id("\n")


class _WordMemory:
    """Direct-mapped cache of token ids by word hash, stored in flat arrays. A slot collision evicts the older word."""

    def __init__(self):
        self._slots = np.zeros(_SLOTS, _CACHE_SLOT_DTYPE)
        self._pool = bytearray()

    def ids_of(
        self,
        words: Words,
        encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets. Each uncached word is passed to ``encode`` once."""
        if len(self._pool) > _REMEMBERED_IDS * ID_TYPE.itemsize:
            self._slots["hash"], self._pool = 0, bytearray()
        slot_indices = (words.hashes % np.uint64(_SLOTS)).view(np.int64)
        entries = self._slots.take(slot_indices)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        if len(misses):
            hashes, first_indices, inverse = np.unique(
                words.hashes[misses], return_index=True, return_inverse=True
            )
            new_entries = self._pooled(
                hashes, *encode(words.spellings(misses[first_indices]))
            )
            self._slots[slot_indices[misses[first_indices]]], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        offsets = np.concatenate([[0], np.cumsum(entries["count"])])
        pool_indices = np.repeat(
            entries["start"] - offsets[:-1], entries["count"]
        ) + np.arange(offsets[-1])
        return np.frombuffer(self._pool, ID_TYPE).take(pool_indices), offsets

    def _pooled(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Append the token ids of new words to the pool and return the cache entries that point to them."""
        entries = np.empty(len(hashes), _CACHE_SLOT_DTYPE)
        entries["hash"], entries["count"] = hashes, counts
        entries["start"] = (
            len(self._pool) // ID_TYPE.itemsize + np.cumsum(counts) - counts
        )
        self._pool += ids.tobytes()
        return entries
