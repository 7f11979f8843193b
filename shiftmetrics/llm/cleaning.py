"""Corpus cleaning steps that use operator results to drop documents or remove passages.

Each function preserves the input columns, regardless of their names, so the steps can be chained in any order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.decision_list import Rule
from shiftmetrics.llm.decontamination import decontaminate
from shiftmetrics.llm.frames import passthrough_struct
from shiftmetrics.llm.quality_rules import apply_quality_rules
from shiftmetrics.llm.substring_dedup import remove_repeated_passages


def drop_low_quality_documents(
    docs: DataFrame, rules: Sequence[Rule], **kwargs
) -> DataFrame:
    """Keep the documents that pass ``apply_quality_rules``. Null and empty texts are dropped."""
    return _restore_columns(
        apply_quality_rules(_nest_extra_columns(docs), rules, **kwargs).filter("kept"),
        "text",
    )


def deduplicate_passages(docs: DataFrame, **kwargs) -> DataFrame:
    """Apply ``remove_repeated_passages`` and drop documents that lose every word. Null and empty texts are kept."""
    cleaned = remove_repeated_passages(_nest_extra_columns(docs), **kwargs)
    return _restore_columns(
        cleaned.filter("n_removed = 0 OR n_removed < n_words"), "clean_text"
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Return the documents that pass ``decontaminate``, with their cleaned text. Null and empty texts are kept."""
    return _restore_columns(
        decontaminate(_nest_extra_columns(docs), benchmark, **kwargs).filter("kept"),
        "clean_text",
    )


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the other columns in a struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        passthrough_struct(docs, ()).withField("text", F.lit("")).alias("original"),
    )


def _restore_columns(df: DataFrame, text_col: str) -> DataFrame:
    """Restore the original columns, taking ``text`` from ``text_col``. Recompute ``n_chars`` where the text changed."""
    row = F.col("original").withField("text", F.col(text_col))
    if "n_chars" in df.schema["original"].dataType.names:
        n_chars = F.when(
            F.col(text_col) != F.col("text"), F.length(text_col)
        ).otherwise(F.col("original.n_chars"))
        row = row.withField("n_chars", n_chars)
    return df.select(row.alias("row")).select("row.*")
