"""An index from each word window in a corpus to a reference block containing an earlier occurrence.

A reference block is a fixed-size segment of a document. An index entry is (window hash, document, block). Entries and
the links produced by duplicates outnumber documents by a factor of hundreds, so they are shuffled as packed arrays.
Each task deduplicates a million entries at a time before the shuffle, so even a passage shared by a third of all
documents does not create a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.batches import (
    coalesce_arrays,
    map_batches,
    iter_batch_slices,
    text_bytes,
)
from shiftmetrics.llm.parcels import Batches, HashRanges, Payload
from shiftmetrics.llm.words import PRESERVE_CASE, Words, repeated, run_start_mask

# Approximate number of 24-byte entries a task buffers, in addition to the distinct entries of one hash range.
ENTRIES_AT_ONCE = 1 << 20
TEXT_BYTES_PER_RANGE = 4 << 20

_ENTRIES, _LINKS = range(2)
_LINK_COLUMNS = ("doc_id", "source_id", "block")


def find_reference_links(texts: DataFrame, window: int, block_words: int) -> DataFrame:
    """Return (``doc_id``, ``source_id``, ``block``) rows linking each document to the blocks to compare it against.

    Every window that also occurs in a document with a smaller id starts in one of the linked blocks. Block ``n``
    covers the windows that start from word ``n * block_words`` onwards. Rows with a null id are ignored.
    """
    texts = texts.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_bytes()
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = HashRanges.at_least(
        1 + total_bytes // TEXT_BYTES_PER_RANGE, ENTRIES_AT_ONCE
    )

    def build_index(batches: Batches) -> Iterator[Payload]:
        for chunk in coalesce_arrays(
            _iter_index_entries(batches, window, block_words), ranges.at_once
        ):
            yield from zip((_ENTRIES, _LINKS), _resolve_first_occurrences(chunk))

    def build_links(batches: Batches) -> Iterator[Payload]:
        for chunk in coalesce_arrays(
            _resolve_hash_ranges(batches, ranges), ranges.at_once
        ):
            yield _LINKS, _deduplicate_links(chunk)

    # Sort to make task retries deterministic. Map-side deduplication depends on row order, which a shuffle does not
    # preserve. If a retry resolved different duplicates, tasks reading a mix of old and new output would miss some.
    entries = ranges.deliver(texts.sortWithinPartitions("doc_id", "text"), build_index)
    schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    return map_batches(
        ranges.deliver(entries, build_links),
        lambda batches: _deduplicate_link_batches(batches, ranges),
        schema,
    )


def _iter_index_entries(
    batches: Batches, window: int, block_words: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            words = Words(batch["text"][batch_slice].to_pylist(), PRESERVE_CASE)
            starts, hashes = words.windows(window)
            rows = words.rows[starts]
            blocks = (starts - words.bounds[rows]) // block_words
            yield np.column_stack(
                [
                    hashes.view(np.int64),
                    batch["doc_id"][batch_slice].to_numpy()[rows],
                    blocks,
                ]
            )


def _resolve_hash_ranges(batches: Batches, ranges: HashRanges) -> Iterator[np.ndarray]:
    """Yield links for the duplicates in each hash range, passing through links resolved before the shuffle."""
    for _, kind, chunks in ranges.gathered(batches):
        earliest = np.empty((0, 3), np.int64)
        for chunk in chunks:
            earliest, links = (
                (earliest, chunk)
                if kind == _LINKS
                else _resolve_first_occurrences(np.concatenate([earliest, chunk]))
            )
            yield links


def _deduplicate_link_batches(batches: Batches, ranges: HashRanges) -> Batches:
    """Deduplicate links partitioned by document. A copied block's windows produce the same link in many hash ranges."""
    for _, _, chunks in ranges.gathered(batches):
        links = np.empty((0, 3), np.int64)
        for chunk in chunks:
            links = _deduplicate_links(np.concatenate([links, chunk]))
        yield pa.record_batch(dict(zip(_LINK_COLUMNS, links.T)))


def _resolve_first_occurrences(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest entry for each hash and the distinct links to it from other documents with that hash.

    Any earlier occurrence proves a duplicate, so a link remains valid if an even earlier entry is found later.
    """
    repeat_indices = np.flatnonzero(repeated(entries[:, 0]))
    repeat_indices = repeat_indices[
        np.lexsort((entries[repeat_indices, 1], entries[repeat_indices, 0]))
    ]
    is_first = run_start_mask(entries[repeat_indices, 0])
    duplicates = repeat_indices[~is_first]
    sources = repeat_indices[is_first][np.cumsum(is_first)[~is_first] - 1]
    links = _deduplicate_links(
        np.column_stack(
            [entries[duplicates, 1], entries[sources, 1], entries[sources, 2]]
        )
    )
    is_earliest = np.ones(len(entries), bool)
    is_earliest[duplicates] = False
    return entries.compress(is_earliest, axis=0), links[links[:, 0] != links[:, 1]]


def _deduplicate_links(links: np.ndarray) -> np.ndarray:
    table = pa.table(dict(zip(_LINK_COLUMNS, links.T)))
    return np.column_stack(
        table.group_by(_LINK_COLUMNS, use_threads=False).aggregate([]).columns
    )
