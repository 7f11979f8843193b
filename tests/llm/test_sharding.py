"""Tests that sharding balances shards by byte size, assigns contiguous slots and uses a single shuffle."""

import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq

from shiftmetrics.llm import queries
from shiftmetrics.llm.sharding import assign_shards, write_shards
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    documents,
    generate_prose,
)


def assert_balanced_and_contiguous(rows, n_shards: int):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    target_bytes = sum(row.size for row in rows) / n_shards
    max_row_bytes = max(row.size for row in rows)
    assert set(rows_by_shard) <= set(range(n_shards))
    for shard in range(n_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert abs(sum(row.size for row in rows_by_shard[shard]) - target_bytes) <= max(
            0.002 * target_bytes, max_row_bytes
        )


def test_sample_corpus_is_balanced_with_single_shuffle(spark, sample_folder):
    result = queries.balanced_shards(spark, sample_folder)
    assert get_physical_plan(result).count("Exchange") == 1 and not re.search(
        "Python|Arrow", get_physical_plan(result)
    )
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_id(sample_folder, "documents").items()
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert collect_by_id(result, "size", "text_crc32") == expected
    assert_balanced_and_contiguous(result.collect(), 24)


def test_splits_only_oversized_duplicate_groups_across_shards(spark):
    texts = (
        [generate_prose(30, 0)] * 1500
        + [generate_prose(30, n) for n in range(1, 1000)] * 3
        + [generate_prose(200, 0)]
    )
    rows = assign_shards(documents(spark, texts), 12, task_bytes=20_000).collect()
    assert_balanced_and_contiguous(rows, 12)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]


def test_handles_edge_case_and_duplicate_rows_with_excess_shards(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        *[(7, "repeated")] * 3,
    ]
    result = assign_shards(spark.createDataFrame(rows, DOCUMENT_SCHEMA), 24).collect()
    assert len(result) == len(rows)
    assert_balanced_and_contiguous(result, 24)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    texts = [generate_prose(20, n) for n in range(300)]
    write_shards(assign_shards(documents(spark, texts), 3), str(tmp_path / "shards"))
    actual_texts = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        rows = [
            row
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.read_table(file).to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        actual_texts += [row["text"] for row in rows]
    assert sorted(actual_texts) == sorted(texts)
