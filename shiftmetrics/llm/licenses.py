"""Detect license notices anywhere in a document using only built-in Spark functions.

Texts are split into windows of word shingles with 50% overlap, using one window size per template size class. MinHash
LSH retrieves candidate templates for each window, which are then verified by exact containment. Shingles absent from
every template can't contribute to containment and are dropped during the scan, so ordinary prose is never MinHashed
or shuffled.
"""

import json
from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.llm.frames import checkpoint_frame
from shiftmetrics.llm.license_templates import TEMPLATES
from shiftmetrics.operators.lookup import Lookup

# Whitespace and punctuation from ASCII, Latin-1 and the Unicode General Punctuation block.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\xBF\x{2000}-\x{206F}]+"
_SHINGLE_WORDS = 3
# A notice still fits in one window if inserted words make it longer than its template by up to this factor.
_TEMPLATE_LENGTH_FACTOR = 1.25
# A notice may fill only a sixth of its window. At that similarity, two rows per band would need 7x as many bands.
_BAND_ROWS = 1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return one row per ``doc_id`` with its sorted ``licenses`` and their supporting ``matches``.

    ``templates`` are (license, text) pairs. A template matches if the fraction of its three-word shingles found in a
    window is at least ``containment``, ignoring case and punctuation. Each match has the ``license``, the ``template``
    index, its highest ``containment``, and ``window_start`` and ``window_end`` as word offsets. ``miss_probability``
    bounds the false negative rate of LSH retrieval.

    Documents with no matches or no text get empty arrays. Rows with the same ID, including null, are scanned
    separately and aggregated into one result. Templates with fewer than three words never match.
    """
    num_bands = required_band_count(containment, miss_probability)
    catalogue = checkpoint_frame(
        _build_template_catalogue(docs.sparkSession, templates)
    )
    windows = checkpoint_frame(_build_candidate_windows(docs, catalogue, containment))
    # Notices are boilerplate, so deduplicate windows across documents to MinHash and verify each only once.
    window_matches = _match_templates(
        windows.select("stride", "shingles").distinct(),
        catalogue,
        num_bands,
        containment,
    )
    doc_matches = Lookup.of(window_matches, "stride", "shingles").attach(
        windows, "inner"
    )

    best_window = F.max(
        F.struct("containment", (-F.col("start")).alias("earliness"))
    ).alias("best")
    match = F.expr(
        "struct(license, template, best.containment AS containment, -best.earliness AS window_start,"
        f" 2 * stride + {_SHINGLE_WORDS - 1} - best.earliness AS window_end) AS match"
    )
    matches = (
        doc_matches.groupBy("doc_id", "license", "template", "stride")
        .agg(best_window)
        .select("doc_id", match)
    )
    return (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list("match")).alias("matches"))
        .select(
            "doc_id", F.array_distinct("matches.license").alias("licenses"), "matches"
        )
    )


def required_band_count(containment: float, miss_probability: float) -> int:
    """Return the number of LSH bands needed to meet ``miss_probability`` for the least similar matching window.

    A stride is less than twice the template length scaled by ``_TEMPLATE_LENGTH_FACTOR``, and a window is two strides.
    """
    min_similarity = containment / (4 * _TEMPLATE_LENGTH_FACTOR + 1 - containment)
    return ceil(log(miss_probability) / log(1 - min_similarity**_BAND_ROWS))


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's shingle set (``wanted``) and ``stride`` (its scaled size rounded up to a power of two)."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    texts = spark.range(1).select(
        F.posexplode(template_array).alias("template", "entry")
    )
    shingles = _explode_shingles(
        texts.selectExpr("template", "entry[0] AS license", "entry[1] AS text")
    )
    catalogue = shingles.groupBy("template", "license").agg(
        F.collect_set("shingle").alias("wanted")
    )
    return catalogue.withColumn(
        "stride",
        F.expr(
            f"shiftleft(1, int(ceil(log2({_TEMPLATE_LENGTH_FACTOR} * size(wanted)))))"
        ),
    )


def _explode_shingles(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per shingle, with its ``position`` and ``shingle`` hash."""
    words = F.array_remove(F.split(F.lower("text"), _SEPARATOR_PATTERN), "")
    count_sql = f"greatest(size(words) - {_SHINGLE_WORDS - 1}, 0)"
    slices_sql = ", ".join(
        f"slice(words, {start}, {count_sql})" for start in range(1, _SHINGLE_WORDS + 1)
    )
    passthrough_columns = [name for name in texts.columns if name != "text"]
    return (
        texts.select(*passthrough_columns, words.alias("words"))
        .selectExpr(
            *passthrough_columns,
            f"posexplode(arrays_zip({slices_sql})) AS (position, run)",
        )
        .select(*passthrough_columns, "position", F.xxhash64("run").alias("shingle"))
    )


def _build_candidate_windows(
    docs: DataFrame, catalogue: DataFrame, containment: float
) -> DataFrame:
    """Return the windows with enough template ``shingles`` to potentially match a template in their size class."""
    template_shingles = catalogue.select(
        "stride", F.size("wanted").alias("size"), F.explode("wanted").alias("shingle")
    )
    # Safe to broadcast: the shingles are no larger than the template list the caller already holds in memory.
    shingle_lookup = F.broadcast(
        template_shingles.groupBy("shingle", "stride").agg(
            F.min("size").alias("smallest")
        )
    )
    hits = _explode_shingles(
        docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    ).join(shingle_lookup, "shingle")
    window_starts = F.expr(
        "array(position - position % stride, position - position % stride - stride)"
    )
    return (
        hits.withColumn("start", F.explode(window_starts))
        .filter("start >= 0")
        .groupBy("doc_id", "version", "stride", "start")
        .agg(
            F.array_sort(F.collect_set("shingle")).alias("shingles"),
            F.min("smallest").alias("smallest"),
        )
        .filter(F.size("shingles") / F.col("smallest") >= containment)
        .drop("version", "smallest")
    )


def _match_templates(
    windows: DataFrame, catalogue: DataFrame, num_bands: int, containment: float
) -> DataFrame:
    """Join windows to templates on LSH band hash and keep the pairs that meet the ``containment`` threshold."""
    lsh_index = catalogue.select(
        "template", "stride", _explode_band_hashes("wanted", num_bands)
    )
    candidates = windows.select("*", _explode_band_hashes("shingles", num_bands)).join(
        F.broadcast(lsh_index), ["stride", "band"]
    )
    return (
        candidates.select("shingles", "template")
        .distinct()
        .join(F.broadcast(catalogue), "template")
        .withColumn(
            "containment",
            F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted"),
        )
        .filter(F.col("containment") >= containment)
        .drop("wanted")
    )


def _explode_band_hashes(shingles_column: str, num_bands: int) -> Column:
    """Explode a shingle set into one row per LSH band, with a hash of the band's index and MinHash values."""
    minhash_exprs = (
        f"array_min(transform({shingles_column}, s -> xxhash64(s, band, {row})))"
        for row in range(_BAND_ROWS)
    )
    return F.expr(
        f"explode(transform(sequence(1, {num_bands}), band -> xxhash64(band, {', '.join(minhash_exprs)}))) AS band"
    )
