"""Pipeline from raw documents to packed training sequences: filter, deduplicate twice, decontaminate, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and the benchmark.
All but the last preserve the schema of ``docs``. Empty input gives empty output. The first stage drops null and empty
texts; the next three pass them through unchanged when called directly.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics import files
from shiftmetrics.llm.cleaning import (
    remove_benchmark_passages,
    drop_low_quality_documents,
    deduplicate_passages,
)
from shiftmetrics.llm.near_duplicates import drop_near_duplicates
from shiftmetrics.llm.packing import assemble_sequences, pack
from shiftmetrics.llm.quality_rules import learn_quality_rules
from shiftmetrics.llm.queries import SEQUENCE_LENGTH, default_tokenizer_file, read_table
from shiftmetrics.llm.tokens import tokenize_into_pieces
from shiftmetrics.session import build_session
from shiftmetrics.workspace import new_folder_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labelled documents."""
    rules = learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality_documents(docs, rules)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents with no remaining content."""
    return deduplicate_passages(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark, and drop documents that are mostly contaminated."""
    return remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    chunks_df = tokenize_into_pieces(
        docs, default_tokenizer_file(), capacity=SEQUENCE_LENGTH
    )
    return pack(chunks_df, SEQUENCE_LENGTH).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, progress: str | None = None) -> DataFrame:
    """Apply all ``STAGES`` to the documents in ``sf_dir``, checkpointing each stage's output as Parquet.

    Checkpoints go to ``progress``, or to the shared directory by default. Given the ``progress`` of an interrupted run
    on the same data, the pipeline resumes at the first incomplete stage. Each attempt at a stage writes to its own
    directory, so nothing is overwritten.
    """
    docs = read_table(spark, sf_dir, "documents")
    run_dir = progress or new_folder_path(spark, "corpus")
    is_complete = True
    for name, stage in STAGES:
        attempt = _get_last_attempt_number(spark, f"{run_dir}/{name}")
        is_complete = is_complete and files.exists(
            spark, f"{run_dir}/{name}/attempt-{attempt}/_SUCCESS"
        )
        if not is_complete:
            attempt += 1
            stage(spark, docs, sf_dir).write.parquet(
                f"{run_dir}/{name}/attempt-{attempt}"
            )
        docs = spark.read.parquet(f"{run_dir}/{name}/attempt-{attempt}")
    return docs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Turn the documents of a data folder into packed training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a new Parquet folder for the sequences",
    )
    parser.add_argument(
        "--progress",
        metavar="PATH",
        help="keep each stage's result here, and resume from it",
    )
    args = parser.parse_args(argv)
    assemble_sequences(
        run(spark or build_session(), args.data, args.progress)
    ).write.parquet(args.output)


def _get_last_attempt_number(spark: SparkSession, stage_folder: str) -> int:
    suffixes = (
        path.rpartition("/attempt-")[2]
        for path in files.list_directory(spark, stage_folder)
    )
    return max((int(suffix) for suffix in suffixes if suffix.isdigit()), default=0)


if __name__ == "__main__":
    main()
