"""Test partition overwrites, merges, failure recovery and lookups on stored tables."""

import atexit
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.schemas import SPEED_VIEW_SCHEMA
from shiftmetrics.stores import changes
from shiftmetrics.stores.changes import ChangeLog
from shiftmetrics.stores.table import PartitionedTable
from shiftmetrics.stores.views import SpeedView
from shiftmetrics.workspace import materialize, new_folder_path, get_shared_folder
from tests.builders import at, make_df
from tests.compare import get_file_mtimes, collect_sorted_rows

TOTALS_SCHEMA = "part int, key string, total bigint"


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    """Create a table with two partitions of one row each."""
    table = PartitionedTable(
        spark, str(tmp_path / "table"), TOTALS_SCHEMA, ["part"], sort_by=["key"]
    )
    table.create(make_df(spark, [(1, "a", 5), (2, None, 5)], TOTALS_SCHEMA))
    return table


def add_up(stored: DataFrame, added: DataFrame) -> DataFrame:
    return stored.union(added).groupBy("part", "key").agg(F.sum("total").alias("total"))


def test_merge_does_not_rewrite_unaffected_partitions(spark, table):
    mtimes_before = get_file_mtimes(f"{table.path}/part=1")
    table.merge(make_df(spark, [(2, None, 2), (3, "c", 1)], TOTALS_SCHEMA), add_up)
    assert collect_sorted_rows(table.read()) == [(1, "a", 5), (2, None, 7), (3, "c", 1)]
    assert get_file_mtimes(f"{table.path}/part=1") == mtimes_before


@pytest.fixture
def interrupted_changes(spark, table, monkeypatch) -> DataFrame:
    """Simulate a merge into ``table`` that fails during the partition overwrite, and return its changes."""
    changes_df = make_df(spark, [(1, "a", 1), (2, None, 1)], TOTALS_SCHEMA)
    overwrite = table._overwrite

    def corrupt_partition_and_fail(df: DataFrame) -> None:
        overwrite(make_df(spark, [(1, "half written", 0)], TOTALS_SCHEMA))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_overwrite", corrupt_partition_and_fail)
        table.merge(changes_df, add_up)
    return changes_df


def test_interrupted_merge_is_applied_exactly_once(table, interrupted_changes):
    table.finish_interrupted_merge()
    table.merge(interrupted_changes, add_up)
    assert collect_sorted_rows(table.read()) == [(1, "a", 7), (2, None, 7)]


def test_interrupted_merge_does_not_revert_later_partition_overwrite(
    spark, table, interrupted_changes
):
    table.replace_partitions(make_df(spark, [(1, "a", 100)], TOTALS_SCHEMA))
    table.merge(interrupted_changes, add_up)
    assert collect_sorted_rows(table.read()) == [(1, "a", 101), (2, None, 7)]


def test_files_are_sorted_by_lookup_key(spark, table):
    ids_df = spark.range(500, numPartitions=1)
    table.replace_partitions(
        ids_df.selectExpr("1 AS part", "md5(string(id)) AS key", "id AS total")
    )
    (file,) = Path(table.path, "part=1").glob("*.parquet")
    keys = pq.ParquetFile(file).read()["key"].to_pylist()
    assert len(keys) == 500 and keys == sorted(keys)


def test_large_partition_is_split_across_tasks_without_aqe(spark, table, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    clustered_df = table.clustered(
        spark.range(5000).selectExpr("1 AS part", "string(id) AS key")
    )
    assert clustered_df.select(F.spark_partition_id()).distinct().count() == 8


def test_speed_batch_writes_are_idempotent_and_queryable(spark, tmp_path):
    view = SpeedView(spark, str(tmp_path / "speed"))
    assert view.lookup("o'neil", "2025-10-20T02:00").isEmpty()
    rows = [
        (at(hours=2, seconds=second), None, None, "o'neil", "i", 1.0)
        for second in (-1, 0, 0, 59, 60)
    ]
    for batch_name in ("first", "first", "second"):
        view.write_batch(make_df(spark, rows, SPEED_VIEW_SCHEMA), batch_name)
    assert collect_sorted_rows(view.lookup("o'neil", "2025-10-20T02:00")) == sorted(
        rows[1:4] * 2
    )


def test_speed_lookup_prunes_to_one_hour_with_files_sorted_by_node(spark, tmp_path):
    view = SpeedView(spark, str(tmp_path / "speed"))
    rows = [
        (at(hours=hour), None, None, node, "i", 1.0)
        for node in "zamb"
        for hour in (5, 6)
    ]
    view.write_batch(make_df(spark, rows, SPEED_VIEW_SCHEMA), "first")
    (file,) = view.lookup("a", "2025-10-20T05:00").inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).read()[
        "nodo"
    ].to_pylist() == list("abmz")
    assert view.lookup("a", "2025-10-22T05:00").inputFiles() == []


def make_sum_change_log(spark, path, **options) -> ChangeLog:
    total = F.sum("total").alias("total")
    return ChangeLog(
        spark, str(path), "total bigint", lambda df: df.agg(total), ["total"], **options
    )


@pytest.mark.parametrize(
    ("longest_run", "folders"), [(100, [10, 9, 0]), (3, [10, 9, 6, 3, 0])]
)
def test_change_log_compacts_batches_across_replays_and_restarts(
    spark, tmp_path, monkeypatch, longest_run, folders
):
    monkeypatch.setattr(changes, "FAN_IN", 3)
    for batch_id in range(11):
        if batch_id % 5 == 0:
            log = make_sum_change_log(spark, tmp_path, longest_run=longest_run)
        for _ in range(2):
            log.write_batch(
                make_df(spark, [(2**batch_id,)], "total bigint"),
                f"a-stream-{batch_id:08d}",
            )
        assert (
            log.read(before=f"a-stream-{batch_id:08d}").first().total or 0
        ) == 2**batch_id - 1
        assert log.read().first().total == 2 ** (batch_id + 1) - 1
    assert [int(name[-8:]) for name in log.folders()] == folders


def test_change_log_ignores_partial_writes_and_deletes_only_its_own_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "FAN_IN", 3)
    batch_df = make_df(spark, [(1,)], "total bigint")
    log = make_sum_change_log(spark, tmp_path)
    make_sum_change_log(spark, tmp_path).write_batch(batch_df, "s-00000001")
    batch_df.write.parquet(f"{tmp_path}/s-00000004.stopped")
    for batch_id in (2, 3, 4):
        log.write_batch(batch_df, f"s-{batch_id:08d}")
    assert log.read().first().total == 4
    assert sorted(int(path.name[2:10]) for path in tmp_path.iterdir()) == [1, 3, 4, 4]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_folder_path(spark, "trial").startswith(checkpoint_dir)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_only_library_created_temp_dir_is_deleted_at_exit(tmp_path, monkeypatch):
    exit_handlers = []
    monkeypatch.setattr(
        atexit,
        "register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    context = SimpleNamespace(
        master="local[1]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    configs = ({"spark.checkpoint.dir": str(tmp_path)}, {})
    configured_dir, temp_dir = (
        Path(get_shared_folder(SimpleNamespace(conf=conf, sparkContext=context)))
        for conf in configs
    )
    assert configured_dir == tmp_path and temp_dir.is_dir()
    for handler in exit_handlers:
        handler()
    assert configured_dir.is_dir() and not temp_dir.exists()
