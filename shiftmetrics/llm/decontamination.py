"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a broadcast suffix automaton, so documents are scanned without a shuffle. If the
benchmark needs several automata, all but the last scan only the few candidate texts that pass a window hash prefilter.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.batches import with_computed_columns, share, text_bytes
from shiftmetrics.llm.frames import passthrough_struct, checkpoint_frame
from shiftmetrics.llm.suffix_automaton import WindowAutomaton
from shiftmetrics.llm.words import ALPHANUMERIC, SPANS_SCHEMA, Words, is_in, merge_spans
from shiftmetrics.operators.lookup import Lookup

# The window hashes for this many parts use less memory than a single part's automaton.
PARTS_PER_SCREEN = 32

_OUTPUT_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "clean_text", "kept")
_MATCHES_SCHEMA = f"struct<hit_spans: {SPANS_SCHEMA}, item_ids: array<string>>"


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 10,
    max_coverage: float = 0.5,
    part_bytes: int = 2 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` (word offsets), ``item_ids``, ``clean_text`` and ``kept``.

    ``items`` must have ``item_id`` and ``text`` columns. Matching ignores ASCII case and punctuation in both inputs.
    A word is a hit if it is part of a sequence matching ``window`` consecutive words of an item, or all of a shorter
    item. ``clean_text`` has the hits removed, and ``kept`` is false if the fraction of words hit exceeds
    ``max_coverage``. ``item_ids`` holds the distinct IDs of the matched items as sorted strings.

    Each automaton is built from about ``part_bytes`` of item text and needs on the order of 100 times that in memory.
    Larger benchmarks are hash-partitioned into parts, which gives the same result but costs one extra pass per
    ``PARTS_PER_SCREEN`` parts.

    Rows are evaluated independently, regardless of ID. Null text has no words and stays null. Items without words
    never match; items with a null ID produce hits but are omitted from ``item_ids``.
    """
    items = checkpoint_frame(
        items.select(F.col("item_id").cast("string"), text_bytes()).distinct()
    )
    num_parts = (
        1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    )
    *parts, last_part = (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == i)
        for i in range(num_parts)
    )

    texts = docs.select(
        passthrough_struct(docs, _OUTPUT_COLUMNS),
        "text",
        F.sha2("text", 256).alias("digest"),
    )
    rows = texts.withColumn("earlier", F.lit(None).cast(_MATCHES_SCHEMA))
    if parts:
        matches = reduce(
            DataFrame.union, _find_benchmark_matches(rows.drop("row"), parts, window)
        )
        prior_matches = F.struct(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("hit_spans", "item_ids")
            )
        )
        rows = Lookup.of(
            matches.groupBy("digest").agg(prior_matches.alias("earlier")),
            "digest",
            salts=1,
        ).attach(texts)
    return (
        _scan(rows, last_part, window)
        .withColumn("clean_text", F.coalesce(F.col("rest").cast("string"), "row.text"))
        .withColumn("kept", F.col("n_hit") <= max_coverage * F.col("n_words"))
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def _find_benchmark_matches(
    texts: DataFrame, parts: Sequence[DataFrame], window: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per benchmark part with the ``hit_spans`` and ``item_ids`` of each distinct matching text."""
    for start in range(0, len(parts), PARTS_PER_SCREEN):
        part_group = parts[start : start + PARTS_PER_SCREEN]
        candidates = checkpoint_frame(
            _filter_candidate_texts(texts, part_group, window).distinct()
        )
        for part in part_group:
            yield checkpoint_frame(
                _scan(candidates, part, window)
                .filter("n_hit > 0")
                .select("digest", "hit_spans", "item_ids")
            )


def _filter_candidate_texts(
    texts: DataFrame, parts: Sequence[DataFrame], window: int
) -> DataFrame:
    """Return the texts that share a window hash with an item in ``parts``. The filter has no false negatives."""
    hashes_by_size = {}
    for part in parts:
        item_words = Words([row.text for row in part.collect()], ALPHANUMERIC)
        window_sizes = np.minimum(item_words.counts, window)
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            starts, hashes = item_words.windows(size)
            hashes_by_size.setdefault(size, []).append(
                hashes[window_sizes[item_words.rows[starts]] == size]
            )
    broadcast_hashes = share(
        texts.sparkSession,
        {
            size: np.sort(np.concatenate(arrays))
            for size, arrays in hashes_by_size.items()
        },
    )

    def flag_candidates(batch: list[bytes]) -> dict:
        words = Words(batch, ALPHANUMERIC)
        is_candidate = np.zeros(len(batch), bool)
        for size, item_hashes in broadcast_hashes.value.items():
            starts, hashes = words.windows(size)
            is_candidate[
                words.rows[
                    starts[
                        item_hashes.take(item_hashes.searchsorted(hashes), mode="clip")
                        == hashes
                    ]
                ]
            ] = True
        return {"suspect": is_candidate}

    return (
        with_computed_columns(texts, flag_candidates, "suspect boolean")
        .filter("suspect")
        .drop("suspect")
    )


def _scan(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    matcher = share(rows.sparkSession, _BenchmarkMatcher(items.collect(), window))
    schema = f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>, rest binary"
    return with_computed_columns(
        rows,
        lambda batch, earlier: matcher.value.scan(batch, earlier),
        schema,
        "earlier",
    )


class _BenchmarkMatcher:
    """Matches texts against benchmark items using a suffix automaton over word hashes."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        words = Words([text for _, text in items], ALPHANUMERIC)
        symbols = (
            hashes.tolist() for hashes in np.split(words.hashes, words.bounds[1:-1])
        )
        self._automaton = WindowAutomaton(
            zip((item_id for item_id, _ in items), symbols), window
        )
        self._vocabulary = np.unique(words.hashes)

    def scan(self, texts: list[bytes], prior_matches: list[dict | None]) -> dict:
        """Scan each text for this matcher's items and merge the hits with ``prior_matches``."""
        words = Words(texts, ALPHANUMERIC)
        spans = [
            (
                [(span["start"], span["end"]) for span in prior["hit_spans"]]
                if prior
                else []
            )
            for prior in prior_matches
        ]
        item_id_sets = [
            {frozenset(prior["item_ids"])} if prior else set()
            for prior in prior_matches
        ]
        for row, first, last in self._stretches(words):
            offset = first - int(words.bounds[row])
            for start, end, item_ids in self._automaton.occurrences(
                words.hashes[first : last + 1].tolist()
            ):
                spans[row].append((offset + start, offset + end))
                item_id_sets[row].add(item_ids)
        spans = [merge_spans(row_spans) for row_spans in spans]
        return {
            "n_words": words.counts,
            "n_hit": [
                sum(end - start for start, end in row_spans) for row_spans in spans
            ],
            "hit_spans": spans,
            "item_ids": [
                sorted(set().union(*row_id_sets) - {None})
                for row_id_sets in item_id_sets
            ],
            "rest": [
                words.without(row, row_spans) if row_spans else None
                for row, row_spans in enumerate(spans)
            ],
        }

    def _stretches(self, words: Words) -> list[list[int]]:
        """Return the row and first and last word index of each in-vocabulary run long enough to contain a window.

        An out-of-vocabulary word resets the automaton, so only these runs need to be scanned.
        """
        in_vocab = is_in(words.hashes, self._vocabulary)
        same_run = in_vocab[1:] & in_vocab[:-1] & (words.rows[1:] == words.rows[:-1])
        starts = np.flatnonzero(in_vocab & ~np.r_[False, same_run])
        ends = np.flatnonzero(in_vocab & ~np.r_[same_run, False])
        long_enough = ends - starts + 1 >= self._automaton.shortest_window
        starts = starts[long_enough]
        ends = ends[long_enough]
        return np.column_stack([words.rows[starts], starts, ends]).tolist()
