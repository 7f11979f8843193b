"""Corpus preparation, one step at a time. Tables are Parquet; arguments can be read from a file given as @FILE."""

import logging
from argparse import ArgumentTypeError, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.cli import build_parser, run_command
from shiftmetrics.cli.arguments import (
    AddArguments,
    Command,
    add_output,
    argument,
    deliver,
    require_existing_path,
    path,
)
from shiftmetrics.llm import cleaning, packing
from shiftmetrics.llm.language_model import score_pseudo_likelihood, train_masked_model
from shiftmetrics.llm.licenses import scan_licenses
from shiftmetrics.llm.near_duplicates import drop_near_duplicates
from shiftmetrics.llm.quality_classifier import score_quality, train_quality_model
from shiftmetrics.llm.quality_rules import learn_quality_rules
from shiftmetrics.llm.sharding import assign_shards, write_shards
from shiftmetrics.llm.tokens import tokenize_into_pieces
from shiftmetrics.llm.url_filter import classify_urls

log = logging.getLogger(__name__)


def licenses(spark: SparkSession, args: Namespace) -> None:
    """List the license notices of each document."""
    deliver(scan_licenses(_read_parquet(spark, args.documents)), args)


def urls(spark: SparkSession, args: Namespace) -> None:
    """Classify each page as allowed or blocked, based on URL rules or host reputation."""
    deliver(
        classify_urls(
            _read_parquet(spark, args.pages), _read_parquet(spark, args.rules)
        ),
        args,
    )


def quality(spark: SparkSession, args: Namespace) -> None:
    """Score each document's quality with a model trained without labels."""
    docs = _read_parquet(spark, args.documents)
    deliver(score_quality(docs, train_quality_model(docs)), args)


def fluency(spark: SparkSession, args: Namespace) -> None:
    """Score each document's pseudo-perplexity with a masked language model trained on the corpus."""
    docs = _read_parquet(spark, args.documents)
    deliver(score_pseudo_likelihood(docs, train_masked_model(docs)), args)


def drop_junk(spark: SparkSession, args: Namespace) -> None:
    """Drop low-quality documents using built-in rules and rules learned from labelled documents."""
    docs = _read_parquet(spark, args.documents)
    rules = learn_quality_rules(docs, _read_parquet(spark, args.labels))
    for rule in rules:
        log.info("rejecting where %s", " and ".join(map(str, rule)))
    deliver(cleaning.drop_low_quality_documents(docs, rules), args)


def drop_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each group of exact and near duplicates."""
    deliver(drop_near_duplicates(_read_parquet(spark, args.documents)), args)


def cut_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate passages, keeping the first occurrence in the corpus."""
    deliver(
        cleaning.deduplicate_passages(
            _read_parquet(spark, args.documents), window=args.window
        ),
        args,
    )


def cut_benchmark(spark: SparkSession, args: Namespace) -> None:
    """Remove passages that match benchmark items, and drop documents that consist mostly of them."""
    docs = _read_parquet(spark, args.documents)
    benchmark = _read_parquet(spark, args.benchmark)
    deliver(
        cleaning.remove_benchmark_passages(docs, benchmark, window=args.window), args
    )


def pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenize the documents and pack them into training sequences."""
    pieces = tokenize_into_pieces(
        _read_parquet(spark, args.documents), args.tokenizer, capacity=args.tokens
    )
    deliver(packing.assemble_sequences(packing.pack(pieces, args.tokens)), args)


def shard(spark: SparkSession, args: Namespace) -> None:
    """Shuffle the documents into shard directories of roughly equal size in bytes."""
    write_shards(
        assign_shards(_read_parquet(spark, args.documents), args.shards), args.output
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a corpus command, using the ``spark`` session if provided."""
    run_command(
        build_parser("python -m shiftmetrics.llm", __doc__, COMMANDS), argv, spark
    )


def _read_parquet(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(require_existing_path(spark, location))


def _positive_int(text: str) -> int:
    if not text.isdecimal() or not int(text):
        raise ArgumentTypeError("expected a whole number above 0")
    return int(text)


def _count_argument(name: str, default: int, help_text: str) -> AddArguments:
    return argument(
        name,
        type=_positive_int,
        default=default,
        metavar="N",
        help=f"{help_text} (default: {default})",
    )


_DOCUMENTS_ARG = path("--documents", "a table with doc_id and text")
_PAGES_ARG = path("--pages", "a table with url and html")
_RULES_ARG = path(
    "--rules", "a table with host, path and verdict, which is allow or block"
)
_LABELS_ARG = path("--labels", "a table with doc_id and quality, which is 0 for junk")
_BENCHMARK_ARG = path("--benchmark", "a table with item_id and text")
_TOKENIZER_ARG = path(
    "--tokenizer", "a JSON file of the tokenizers library, on this machine"
)

COMMANDS = (
    Command(licenses, [_DOCUMENTS_ARG, add_output]),
    Command(urls, [_PAGES_ARG, _RULES_ARG, add_output]),
    Command(quality, [_DOCUMENTS_ARG, add_output]),
    Command(fluency, [_DOCUMENTS_ARG, add_output]),
    Command(drop_junk, [_DOCUMENTS_ARG, _LABELS_ARG, add_output]),
    Command(drop_copies, [_DOCUMENTS_ARG, add_output]),
    Command(
        cut_repeats,
        [
            _DOCUMENTS_ARG,
            _count_argument("--window", 20, "the fewest words that are cut"),
            add_output,
        ],
    ),
    Command(
        cut_benchmark,
        [
            _DOCUMENTS_ARG,
            _BENCHMARK_ARG,
            _count_argument("--window", 10, "the words of a match"),
            add_output,
        ],
    ),
    Command(
        pack,
        [
            _DOCUMENTS_ARG,
            _TOKENIZER_ARG,
            _count_argument("--tokens", 2048, "the length of a sequence"),
            add_output,
        ],
    ),
    Command(
        shard,
        [
            _DOCUMENTS_ARG,
            _count_argument("--shards", 24, "how many"),
            path("--output", "a new folder"),
        ],
    ),
)
