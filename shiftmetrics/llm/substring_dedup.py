"""Substring deduplication using relative Lempel-Ziv parsing (Kuruppu et al., SPIRE 2010).

A document's reference is all preceding text, split into blocks. The window index prunes blocks that cannot produce
a long factor. The document is then greedily factorised against the remaining blocks and its own prefix. Every
factor is verified word by word, so a hash collision can never remove text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.batches import with_computed_columns
from shiftmetrics.llm.frames import passthrough_struct, checkpoint_frame
from shiftmetrics.llm.window_index import find_reference_links
from shiftmetrics.llm.words import (
    PRESERVE_CASE,
    SPANS_SCHEMA,
    Span,
    Words,
    merge_spans,
    repeated,
    run_start_mask,
    salt_hashes,
)

_OUTPUT_COLUMNS = ("n_words", "n_removed", "removed_spans", "clean_text")


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 20, block_words: int = 256
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (word offsets) and the deduplicated ``clean_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier, either in a document with
    a smaller id or at an earlier offset in the same text. Words are split on ASCII whitespace and compared verbatim.
    Windows are matched against the original input, so the first occurrence of each is kept. The remaining text keeps
    its line breaks and spacing.

    Null text has no words and stays null. Rows with the same id are not deduplicated against each other, and a row
    with a null id is deduplicated only against itself.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    links = checkpoint_frame(find_reference_links(texts, window, block_words))
    blocks = links.join(
        _extract_reference_blocks(texts, links, window, block_words),
        ["source_id", "block"],
    )
    references = blocks.groupBy("doc_id").agg(F.collect_set("words").alias("blocks"))

    joined = docs.select(passthrough_struct(docs, _OUTPUT_COLUMNS), "doc_id").join(
        checkpoint_frame(references), "doc_id", "left"
    )
    deduplicated = with_computed_columns(
        joined.withColumn("text", F.col("row.text")),
        lambda batch, batch_references: _remove_duplicate_spans(
            batch, batch_references, window
        ),
        f"n_words long, n_removed long, removed_spans {SPANS_SCHEMA}, rest binary",
        "blocks",
    )
    clean_text = F.coalesce(F.col("rest").cast("string"), "row.text")
    return deduplicated.withColumn("clean_text", clean_text).select(
        "row.*", *_OUTPUT_COLUMNS
    )


def _extract_reference_blocks(
    texts: DataFrame, links: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Extract each linked block's ``words`` once, even if many documents reference it. Blocks overlap by a window."""

    def extract_blocks(batch: list[bytes], block_ids_by_row: list[list[int]]) -> dict:
        words = Words(batch, PRESERVE_CASE)
        return {
            "blocks": [
                [
                    (
                        n,
                        words.excerpt(
                            row, n * block_words, (n + 1) * block_words + window - 1
                        ),
                    )
                    for n in block_ids
                ]
                for row, block_ids in enumerate(block_ids_by_row)
            ]
        }

    required_blocks = links.groupBy("source_id").agg(
        F.collect_set("block").alias("wanted")
    )
    sources = texts.withColumnRenamed("doc_id", "source_id").join(
        required_blocks, "source_id"
    )
    blocks = with_computed_columns(
        sources,
        extract_blocks,
        "blocks array<struct<block: long, words: binary>>",
        "wanted",
    )
    return blocks.select("source_id", F.inline("blocks"))


def _remove_duplicate_spans(
    texts: list[bytes], references: list[list[bytes] | None], window: int
) -> dict:
    """Remove duplicate spans from each text. Reference blocks are prepended so that every factor points backwards."""
    groups = [[*(blocks or ()), text] for text, blocks in zip(texts, references)]
    group_sizes = [len(group) for group in groups]
    words = Words([text for group in groups for text in group], PRESERVE_CASE)
    starts, sources = _find_duplicate_windows(
        words, np.repeat(np.arange(len(groups)), group_sizes), window
    )
    codes = words.codes()
    offsets = np.searchsorted(starts, words.bounds)
    doc_rows = np.cumsum(group_sizes, dtype=int) - 1
    spans = [
        merge_spans(
            _iter_factors(
                words,
                codes,
                row,
                starts[offsets[row] : offsets[row + 1]],
                sources[offsets[row] :],
                window,
            )
        )
        for row in doc_rows
    ]
    return {
        "n_words": words.counts[doc_rows],
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ],
        "removed_spans": spans,
        "rest": [
            words.without(row, doc_spans) if doc_spans else None
            for row, doc_spans in zip(doc_rows, spans)
        ],
    }


def _find_duplicate_windows(
    words: Words, group_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted offsets of windows whose hash occurs earlier in their group, and each one's first occurrence."""
    starts, hashes = words.windows(window)
    hashes = salt_hashes(hashes, group_ids[words.rows[starts]])
    repeat_indices = np.flatnonzero(repeated(hashes))
    repeat_indices = repeat_indices[np.argsort(hashes[repeat_indices], kind="stable")]
    is_first = run_start_mask(hashes[repeat_indices])
    sources = starts.copy()
    sources[repeat_indices] = starts[repeat_indices[is_first]][np.cumsum(is_first) - 1]
    return starts[sources < starts], sources[sources < starts]


def _iter_factors(
    words: Words,
    codes: np.ndarray,
    row: int,
    starts: np.ndarray,
    sources: Sequence[int],
    window: int,
) -> Iterator[Span]:
    """Yield the factors of at least ``window`` words from the greedy parse of one text.

    A window that crosses the end of a factor may occur elsewhere in the reference, so parsing resumes at the first
    such window rather than at the factor boundary.
    """
    text_start = words.bounds[row]
    text_end = words.bounds[row + 1]
    i = 0
    while i < len(starts):
        start, source = starts[i], sources[i]
        length = _common_prefix_length(
            codes[start:text_end], codes[source : words.bounds[words.rows[source] + 1]]
        )
        if length >= window:
            yield int(start - text_start), int(start - text_start + length)
        i = max(i + 1, starts.searchsorted(start + length - window + 1))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    start, limit = 0, min(len(left), len(right))
    while start < limit:
        end = min(limit, 2 * start + 512)
        mismatches = left[start:end] != right[start:end]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start = end
    return limit
