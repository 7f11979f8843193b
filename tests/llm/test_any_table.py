"""Test that every operator handles empty input, null IDs, duplicate rows, column name collisions and executor loss."""

import pytest
from pyspark.sql import functions as F

from shiftmetrics.llm.decontamination import decontaminate
from shiftmetrics.llm.language_model import score_pseudo_likelihood, train_masked_model
from shiftmetrics.llm.licenses import scan_licenses
from shiftmetrics.llm.near_duplicates import near_duplicate_groups
from shiftmetrics.llm.packing import pack
from shiftmetrics.llm.quality_classifier import score_quality, train_quality_model
from shiftmetrics.llm.quality_rules import apply_quality_rules, learn_quality_rules
from shiftmetrics.llm.queries import URL_RULES, default_tokenizer_file
from shiftmetrics.llm.sharding import assign_shards
from shiftmetrics.llm.substring_dedup import remove_repeated_passages
from shiftmetrics.llm.tokens import tokenize_into_pieces
from shiftmetrics.llm.url_filter import RULES_SCHEMA, classify_urls
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose

OPERATORS = {
    "licenses": scan_licenses,
    "near_duplicates": near_duplicate_groups,
    "packing": lambda docs: pack(tokenize_into_pieces(docs, default_tokenizer_file())),
    "decontamination": lambda docs: decontaminate(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "quality_rules": lambda docs: apply_quality_rules(
        docs, learn_quality_rules(docs, docs.withColumn("quality", F.col("doc_id") % 2))
    ),
    "url_filter": lambda docs: classify_urls(
        docs.withColumns(
            {"url": F.concat(F.lit("http://"), "text"), "html": F.col("text")}
        ),
        docs.sparkSession.createDataFrame(URL_RULES, RULES_SCHEMA),
    ),
    "sharding": lambda docs: assign_shards(docs, 3),
    "language_model": lambda docs: score_pseudo_likelihood(
        docs, train_masked_model(docs)
    ),
    "quality_classifier": lambda docs: score_quality(docs, train_quality_model(docs)),
    "substring_dedup": remove_repeated_passages,
}
CONFLICTING_COLUMNS = (
    "row key size Shard range blocks rest earlier digest N_WORDS kept rule rules host draw votes words shingles "
    "position group length pieces clean_text _salt a.b c`d"
).split()
ROWS = [
    (1, generate_prose(60, 1)),
    (1, generate_prose(60, 1)),
    (2, generate_prose(60, 1)),
    (None, generate_prose(60, 2)),
    (3, None),
    (None, None),
    (4, ""),
]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results_with_nulls_and_duplicates(spark, name):
    docs = spark.createDataFrame(ROWS, DOCUMENT_SCHEMA).coalesce(2)
    baseline_df = OPERATORS[name](docs)
    wide_df = OPERATORS[name](
        docs.select(
            "*", *(F.lit("extra").alias(column) for column in CONFLICTING_COLUMNS)
        )
    )
    assert len({column.lower() for column in wide_df.columns}) == len(wide_df.columns)
    expected = baseline_df.collect()
    actual = wide_df.collect()
    assert len(expected) == (5 if name == "licenses" else len(ROWS))
    assert sorted(
        repr([row[column] for column in baseline_df.columns]) for row in actual
    ) == sorted(repr(list(row)) for row in expected)
    assert {
        row[column]
        for row in actual
        for column in set(wide_df.columns) - set(baseline_df.columns)
    } <= {"extra"}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_survives_executor_loss(spark, name):
    result = OPERATORS[name](
        spark.createDataFrame(ROWS, DOCUMENT_SCHEMA).repartition(2, "doc_id")
    )
    expected = sorted(map(repr, result.collect()))
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert sorted(map(repr, result.collect())) == expected
