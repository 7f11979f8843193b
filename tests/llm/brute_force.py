"""Brute-force reference implementations that compute expected results for the corpus operators."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def make_shingles(tokens: list[str], width: int) -> set[tuple[str, ...]]:
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def digest(parts: list[str], separator: str) -> str:
    return sha256(separator.join(parts).encode()).hexdigest()


def near_duplicates(
    texts: dict[int, str | None], threshold_percent: int = 75
) -> dict[int, tuple]:
    """Return (n_shingles, component_id, kept) for each document, using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: make_shingles(words(lowercase_ascii(text)), 5)
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and groups[a] is not groups[b]
        ):
            intersection_size = len(shingles[a] & shingles[b])
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in texts
    }


def deduplicate_words(
    texts: dict[int, str | None], width: int = 20
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        doc_words, duplicate_positions = words(texts[doc_id]), set()
        for start, ngram in enumerate(windows(doc_words, width)):
            if ngram in seen:
                duplicate_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(doc_words)
            if position not in duplicate_positions
        ]
    return deduplicated


def find_contamination(
    texts: dict[int, str | None], items: list[tuple], width: int = 10
) -> dict[int, tuple]:
    """Return each document's clean words, contaminated word count and matched benchmark item IDs."""
    item_ids_by_ngram, results = defaultdict(set), {}
    for item_id, text in items:
        for ngram in make_shingles(plain_words(text), width):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in texts.items():
        doc_words, matched_positions, item_ids = plain_words(text), set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(doc_words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        clean_words = [
            word
            for position, word in enumerate(doc_words)
            if position not in matched_positions
        ]
        results[doc_id] = (
            clean_words,
            len(matched_positions),
            sorted(str(item_id) for item_id in item_ids - {None}),
        )
    return results


def compute_quality_stats(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for the text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    n_repeated = len(
        {
            i + n
            for i, trigram in enumerate(windows(tokens, 3))
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )
