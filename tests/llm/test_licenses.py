"""Tests that license notices are detected at any offset, only when one window meets the containment threshold."""

import pytest

from shiftmetrics.llm import queries
from shiftmetrics.llm.license_templates import TEMPLATES
from shiftmetrics.llm.licenses import required_band_count, scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    documents,
    replace_random_words,
    generate_prose,
)

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LicenseRef-Proprietary": "All rights reserved.",
    "MIT": "Released under the MIT License.",
}
LONG_MIT = max((text for name, text in TEMPLATES if name == "MIT"), key=len)


def shingles(text: str | None) -> set:
    return set(brute_force.windows(brute_force.plain_words(text), 3))


def find_contained_licenses(text: str | None) -> list[str]:
    doc_shingles = shingles(text)
    return sorted(
        {
            name
            for name, template in TEMPLATES
            if len(shingles(template) & doc_shingles) / len(shingles(template)) >= 0.8
        }
    )


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    texts = read_column_by_id(sample_folder, "documents")
    actual = collect_by_id(queries.license_scan(spark, sample_folder), "licenses")
    assert actual == {
        doc_id: ",".join(find_contained_licenses(text))
        for doc_id, text in texts.items()
    }
    assert set(NOTICES) <= set(actual.values())


def test_detects_templates_at_any_offset_and_after_edits(spark, as_if_large):
    texts = [
        f"{generate_prose(7 * n, n)} {template} {generate_prose(40, n)}"
        for n, (_, template) in enumerate(TEMPLATES * 3)
    ]
    texts += [
        f"{generate_prose(n, n)} {replace_random_words(LONG_MIT, n % 7, n)}"
        for n in range(130)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{generate_prose(200_000, 1)}\n{LONG_MIT.upper()}"]
    actual = collect_by_id(scan_licenses(documents(spark, texts)), "licenses")
    assert actual == {
        doc_id: find_contained_licenses(text) for doc_id, text in enumerate(texts)
    }


def test_reports_license_and_match_window_for_each_notice(spark):
    texts = [f"{generate_prose(100, 1)} {notice}" for notice in NOTICES.values()]
    matches_by_id = collect_by_id(scan_licenses(documents(spark, texts)), "matches")
    for doc_id, name in enumerate(NOTICES):
        (match,) = matches_by_id[doc_id]
        assert (match.license, match.containment) == (name, 1.0)
        window = " ".join(
            brute_force.plain_words(texts[doc_id])[
                match.window_start : match.window_end
            ]
        )
        assert shingles(TEMPLATES[match.template][1]) <= shingles(window)


def test_ignores_notice_split_across_distant_spans_or_rows(spark):
    prefix = " ".join(LONG_MIT.split()[:26])
    suffix = " ".join(LONG_MIT.split()[23:])
    rows = [
        (1, f"{prefix} {generate_prose(500, 1)} {suffix}"),
        (2, prefix),
        (2, suffix),
        (None, LONG_MIT),
        (None, LONG_MIT),
    ]
    assert collect_by_id(
        scan_licenses(spark.createDataFrame(rows, DOCUMENT_SCHEMA)), "licenses"
    ) == {1: [], 2: [], None: ["MIT"]}


def test_supports_custom_templates(spark):
    docs = documents(spark, ["Use it “as you” please!", "too short"])
    result = scan_licenses(
        docs, [("Own", "use it as you please"), ("Never", "too short")]
    )
    assert collect_by_id(result, "licenses") == {0: ["Own"], 1: []}


@pytest.mark.parametrize("size", [1, 2, 7, 13, 52, 1000])
def test_band_count_bounds_false_negative_rate_at_minimum_similarity(size):
    stride = next(2**power for power in range(20) if 2**power >= 1.25 * size)
    similarity = 0.8 * size / (2 * stride + 0.2 * size)
    assert (1 - similarity) ** required_band_count(0.8, 1e-6) <= 1e-6
