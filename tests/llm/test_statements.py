"""Tests that the exact corpus queries match their reference SQL in DuckDB on the sample corpus and edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftmetrics.llm import queries, statements
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_prose

STATEMENTS_BY_QUERY = {
    queries.near_duplicates: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_contamination: statements.BENCHMARK_HITS_SQL,
    queries.repeated_passages: statements.SUBSTRING_DEDUP_SQL,
}


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-corpus")
    text = generate_prose(200, 1)
    item = generate_prose(30, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        text,
        replace_random_words(text, 2, 3),
        replace_random_words(text, 30, 4),
        f"{text} {item.upper()}",
    ]
    items = {
        "item_id": [9, 10, 10, 3, 4, None],
        "text": [item, item, "one", "It's 12:30", None, "again"],
    }
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        folder / "documents.parquet",
    )
    pq.write_table(pa.table(items), folder / "benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize("corpus", ["sample_folder", "odd_folder"])
@pytest.mark.parametrize("query", STATEMENTS_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, corpus):
    folder = request.getfixturevalue(corpus)
    result = query(spark, folder)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(STATEMENTS_BY_QUERY[query])
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
