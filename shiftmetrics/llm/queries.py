"""Queries that apply each corpus operator, with its production settings, to the tables in a data directory.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). The results contain digests in place of texts and token ids, for audits and comparisons.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.llm.batches import text_bytes
from shiftmetrics.llm.decontamination import decontaminate
from shiftmetrics.llm.language_model import score_pseudo_likelihood, train_masked_model
from shiftmetrics.llm.licenses import scan_licenses
from shiftmetrics.llm.near_duplicates import near_duplicate_groups
from shiftmetrics.llm.packing import pack
from shiftmetrics.llm.quality_classifier import score_quality, train_quality_model
from shiftmetrics.llm.quality_rules import apply_quality_rules, learn_quality_rules
from shiftmetrics.llm.sharding import assign_shards
from shiftmetrics.llm.substring_dedup import remove_repeated_passages
from shiftmetrics.llm.tokens import tokenize_into_pieces
from shiftmetrics.llm.url_filter import RULES_SCHEMA, classify_urls

SEQUENCE_LENGTH = 2048
NUM_SHARDS = 24
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document mentions, comma-separated, and the highest template containment score."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
        F.to_json("matches").alias("matches"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, and whether deduplication keeps the document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_file or default_tokenizer_file(), capacity=SEQUENCE_LENGTH
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document match benchmark items, with the count and a digest of those items."""
    contamination = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, with the rule or trust scores behind the verdict."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        spark.createDataFrame(URL_RULES, RULES_SCHEMA),
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so ``grown_shard`` is always null."""
    return assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_pseudo_likelihood(docs, train_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised classifier."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document duplicate earlier text, and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    # Collapse whitespace runs. The pattern skips single spaces, which need no replacement.
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("clean_text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
