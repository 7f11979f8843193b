"""Check that each stream matches its batch SQL query across micro-batches, restarts and crash recovery."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shiftmetrics.functions.indicators import LOAD, MEMORY_USED
from shiftmetrics.operators.rules import ThresholdRules
from shiftmetrics.plans.serving.upkeep import compact_speed_rows
from shiftmetrics.schemas import (
    MESSAGE_ID,
    MESSAGE_ORDER,
    MESSAGE_SCHEMA,
    THRESHOLD_RULE_SCHEMA,
)
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.sources.topics import ParquetTopic
from shiftmetrics.statements import load_statements
from shiftmetrics.stores import changes
from shiftmetrics.stores.views import SpeedView
from shiftmetrics.streaming.alerts import AlertLog
from shiftmetrics.streaming.boards import LatestValueTable, NodeGroupTable
from shiftmetrics.streaming.runner import Schedule
from shiftmetrics.streaming.sessions import NodeSessions
from shiftmetrics.streaming.speed import (
    KeyedSpeedView,
    start_refreshing_speed_view,
    start_speed_view,
)
from shiftmetrics.streaming.summaries import (
    LiveHourlyView,
    MemoryShare,
    SlidingGroupLoad,
)
from tests.builders import (
    Message,
    make_arrow_table,
    at,
    make_df,
    make_node_record,
    sample,
    make_specs,
    make_topic_rows,
)
from tests.compare import (
    assert_matches_statement,
    assert_same_rows,
    collect_sorted_rows,
    select,
)

PARTS = 3
LIVE_TABLES = (
    KeyedSpeedView,
    LiveHourlyView,
    LatestValueTable,
    MemoryShare,
    NodeSessions,
    AlertLog,
)


class StreamRestartHarness:
    """Feeds a topic from the edge-case dataset to a stream in chunks, restarting the query for each chunk.

    The second micro-batch fails after writing its output but before Spark commits it, so it is replayed.
    """

    def __init__(self, data: DataFolder, work_dir: Path):
        self.data = data
        self.folder = work_dir
        self.table_path = str(work_dir / "table")
        self.crash, self.order = False, MESSAGE_ORDER

    def run(
        self,
        start_query: Callable[[DataFrame, Schedule], StreamingQuery],
        topic_name: str = "metric_messages",
        step: int = 1,
    ) -> None:
        """Feed the chunks in order, or newest first with ``step=-1``."""
        messages = pq.read_table(self.data.location(topic_name)).sort_by(
            [(column, "ascending") for column in self.order]
        )
        chunk_size = len(messages) // PARTS + 1
        input_dir = self.folder / "inbox"
        input_dir.mkdir()

        def process_available() -> None:
            schedule = Schedule(str(self.folder / "progress"), drain=True)
            start_query(
                ParquetTopic(str(input_dir)).stream(self.data.spark), schedule
            ).awaitTermination()

        for chunk_index in range(PARTS)[::step]:
            pq.write_table(
                messages.slice(chunk_index * chunk_size, chunk_size),
                input_dir / f"{chunk_index}.parquet",
            )
            if chunk_index == 1:
                self.crash = True
                with pytest.raises(StreamingQueryException, match="rehearsed crash"):
                    process_available()
                self.crash = False
            process_available()

    def check(self, actual_df: DataFrame, query_name: str) -> None:
        assert_matches_statement(
            actual_df, load_statements()[query_name], self.data.path
        )


@pytest.fixture
def rehearsal(spark, awkward_folder, tmp_path, monkeypatch) -> StreamRestartHarness:
    harness = StreamRestartHarness(DataFolder(spark, awkward_folder), tmp_path)
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(
        writer: DataStreamWriter, process_batch: Callable
    ) -> DataStreamWriter:
        def process_then_crash(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            if harness.crash:
                raise ConnectionError("rehearsed crash")

        return original_foreach_batch(writer, process_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(changes, "FAN_IN", 2)
    return harness


@pytest.fixture(scope="module")
def specs(spark, awkward_folder):
    return DataFolder(spark, awkward_folder).specs()


def test_speed_view(spark, specs, rehearsal):
    view = SpeedView(spark, rehearsal.table_path)
    rehearsal.run(
        lambda stream, schedule: start_speed_view(
            stream, specs, [view.write_batch], schedule
        )
    )
    rehearsal.check(view.rows(), "speed_view_stream")
    rehearsal.check(
        compact_speed_rows(view.rows(), f"{rehearsal.folder}/compacted").rows(),
        "speed_view_stream",
    )


def test_keyed_speed_view_with_out_of_order_batches(spark, specs, rehearsal):
    view = KeyedSpeedView(spark, rehearsal.table_path)
    rehearsal.run(lambda stream, schedule: view.start(stream, specs, schedule), step=-1)
    rehearsal.check(view.rows(), "speed_view_upsert")


def test_node_groups_with_out_of_order_batches(spark, rehearsal):
    table = NodeGroupTable(spark, rehearsal.table_path)
    rehearsal.run(table.start, "spec_messages", step=-1)
    rehearsal.check(table.rows(), "stream_node_groups")


def test_latest_values_with_out_of_order_batches(spark, specs, rehearsal):
    table = LatestValueTable(spark, rehearsal.table_path)
    rehearsal.run(
        lambda stream, schedule: table.start(stream, specs, schedule), step=-1
    )
    rehearsal.check(table.rows(), "stream_latest_values")


def test_hourly_statistics_and_quarantined_samples(spark, specs, rehearsal):
    view = LiveHourlyView(spark, rehearsal.table_path)
    rehearsal.run(lambda stream, schedule: view.start(stream, specs, schedule))
    rehearsal.check(view.rows(), "stream_hourly_stats")
    early_or_late_sql = "SELECT msg_partition, msg_offset FROM samples WHERE abs(epoch_us(msg_time) - epoch_us(ts)) > 7200e6"
    assert_same_rows(
        view.set_aside.read().select(*MESSAGE_ID),
        select(rehearsal.data.path, early_or_late_sql),
    )


def test_sliding_group_load_with_out_of_order_batches(spark, specs, rehearsal):
    table = SlidingGroupLoad(spark, rehearsal.table_path)
    rehearsal.run(
        lambda stream, schedule: table.start(stream, specs, schedule), step=-1
    )
    rehearsal.check(table.rows(), "stream_sliding_group_load")


def test_memory_share_with_out_of_order_batches(spark, rehearsal):
    table = MemoryShare(spark, rehearsal.table_path)
    rehearsal.run(table.start, step=-1)
    rehearsal.check(table.rows(), "stream_memory_share")


def test_sessions(spark, rehearsal):
    table = NodeSessions(spark, rehearsal.table_path)
    rehearsal.run(table.start)
    rehearsal.check(table.rows(), "stream_node_sessions")


@pytest.mark.parametrize(
    "order",
    [MESSAGE_ORDER, ("msg_partition", *MESSAGE_ORDER)],
    ids=["by time", "by partition"],
)
def test_alerts(spark, specs, rehearsal, order):
    partitions = [
        partition
        for (partition,) in select(
            rehearsal.data.path, "SELECT DISTINCT msg_partition FROM samples"
        )
    ]
    rehearsal.order = order
    alert_log = AlertLog(spark, rehearsal.table_path)
    rules = ThresholdRules(rehearsal.data.read("threshold_rules"))
    rehearsal.run(
        lambda stream, schedule: alert_log.start(
            stream, specs, rules, schedule, partitions
        )
    )
    rehearsal.check(alert_log.rows(), "stream_threshold_alerts")


def feed_single_message_batches(
    spark, work_dir: Path, start_query: Callable, messages: list[Message]
) -> Iterator[None]:
    """Process each message in its own micro-batch, yielding after each batch."""
    input_dir = work_dir / "inbox"
    schedule = Schedule(str(work_dir / "progress"), drain=True)
    input_dir.mkdir()
    for batch_index, row in enumerate(make_topic_rows(messages)):
        pq.write_table(
            make_arrow_table([row], MESSAGE_SCHEMA),
            input_dir / f"{batch_index}.parquet",
        )
        start_query(
            ParquetTopic(str(input_dir)).stream(spark), schedule
        ).awaitTermination()
        yield


def test_upsert_applies_corrections_and_ignores_stale_messages(spark, tmp_path):
    view = KeyedSpeedView(spark, f"{tmp_path}/view")
    specs = make_specs(spark)
    messages = [
        sample("a", 1, at(), delay=1),
        sample("b", 2, at(), delay=2),
        sample("a", "nan", at(), delay=9),
        sample("a", 4, at(), delay=5),
    ]
    batches = feed_single_message_batches(
        spark,
        tmp_path,
        lambda stream, schedule: view.start(stream, specs, schedule),
        messages,
    )
    snapshots = [
        dict(collect_sorted_rows(view.rows().groupBy("nodo").agg({"valor": "sum"})))
        for _ in batches
    ]
    assert snapshots == [
        {"a": 1},
        {"a": 1, "b": 2},
        {"a": None, "b": 2},
        {"a": None, "b": 2},
    ]


def test_late_sample_merges_two_sessions(spark, tmp_path):
    table = NodeSessions(spark, f"{tmp_path}/sessions")
    messages = [
        sample("a", 1, at(hours=0)),
        sample("a", 1, at(hours=4)),
        sample("a", 1, at(hours=2), delay=9000),
    ]
    assert [
        table.rows().count()
        for _ in feed_single_message_batches(spark, tmp_path, table.start, messages)
    ] == [1, 2, 1]
    assert collect_sorted_rows(table.rows()) == [("a", at(hours=0), at(hours=4), 3)]


def test_running_stream_refreshes_specs(spark, tmp_path):
    metrics_dir, specs_dir = (tmp_path / name for name in ("metrics", "specs"))
    metrics_dir.mkdir()
    specs_dir.mkdir()
    view = SpeedView(spark, f"{tmp_path}/view")
    schedule = Schedule(f"{tmp_path}/progress")
    stream = ParquetTopic(str(metrics_dir)).stream(spark)
    query = start_refreshing_speed_view(
        stream, ParquetTopic(str(specs_dir)), [view.write_batch], schedule
    )

    def publish(topic_dir: Path, message: Message) -> None:
        # Spark ignores underscore-prefixed files, so writing and then renaming prevents partial reads.
        pq.write_table(
            make_arrow_table(make_topic_rows([message]), MESSAGE_SCHEMA),
            topic_dir / "_incoming",
        )
        (topic_dir / "_incoming").rename(topic_dir / f"{message.arrived.hour}.parquet")

    try:
        for hour, group in ((1, "web"), (2, "db")):
            publish(specs_dir, Message(make_node_record("a", group), at(hours=hour)))
            publish(metrics_dir, sample("a", hour, at(hours=hour)))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(view.rows().select("grupo", "valor")) == [
        ("db", 2.0),
        ("web", 1.0),
    ]


def test_sliding_group_load_includes_partitions_lagging_by_a_month(spark, tmp_path):
    table = SlidingGroupLoad(spark, f"{tmp_path}/load")
    specs = make_specs(spark)
    messages = [sample("a", 1, at(days=days), partition=days) for days in (60, 30, 0)]
    batches = feed_single_message_batches(
        spark,
        tmp_path,
        lambda stream, schedule: table.start(stream, specs, schedule),
        messages,
    )
    assert [table.rows().groupBy().sum("count").first()[0] for _ in batches] == [
        4,
        8,
        12,
    ]


@pytest.mark.parametrize(
    ("max_wait", "states"), [(None, []), (30, ["cleared", "raised"])]
)
def test_below_threshold_sample_from_lagging_partition_prevents_alert(
    spark, tmp_path, max_wait, states
):
    alert_log = AlertLog(spark, f"{tmp_path}/alerts")
    specs = make_specs(spark)
    rules = ThresholdRules(
        make_df(spark, [(1, LOAD, None, None, 5.0, 2)], THRESHOLD_RULE_SCHEMA)
    )
    breaches = [sample("a", 9, at(minutes=1)), sample("a", 9, at(minutes=3))]
    below_threshold_ts = at(minutes=2)
    messages = [
        *breaches,
        sample("b", 1, at(minutes=9)),
        sample("a", 1, below_threshold_ts, partition=1),
        Message("", at(days=1), 1),
    ]

    def start_query(stream: DataFrame, schedule: Schedule) -> StreamingQuery:
        return alert_log.start(stream, specs, rules, schedule, [0, 1], max_wait)

    list(feed_single_message_batches(spark, tmp_path, start_query, messages))
    assert sorted(row.state for row in alert_log.logged().collect()) == states


@pytest.mark.parametrize("kind", LIVE_TABLES)
def test_bytes_written_per_batch_do_not_grow_with_table_size(
    spark, tmp_path, monkeypatch, kind
):
    """Each batch adds 100 new nodes in the same hour and resends the first node's samples."""
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "table"
    seen_files = set()
    bytes_written = []
    input_dir.mkdir()
    for batch_index in range(20):
        nodes = [
            "first",
            *(f"node-{batch_index}-{node_index}" for node_index in range(100)),
        ]
        messages = [
            sample(node, 9, at(), indicator, delay=batch_index)
            for node in nodes
            for indicator in (LOAD, MEMORY_USED)
        ]
        pq.write_table(
            make_arrow_table(make_topic_rows(messages), MESSAGE_SCHEMA),
            input_dir / f"{batch_index:02d}.parquet",
        )
        os.utime(
            input_dir / f"{batch_index:02d}.parquet", (batch_index + 1, batch_index + 1)
        )
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_measurement(
        writer: DataStreamWriter, process_batch: Callable
    ) -> DataStreamWriter:
        def process_and_measure(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            new_files = set(table_dir.rglob("*.parquet")) - seen_files
            seen_files.update(new_files)
            bytes_written.append(sum(file.stat().st_size for file in new_files))

        return original_foreach_batch(writer, process_and_measure)

    monkeypatch.setattr(
        DataStreamWriter, "foreachBatch", foreach_batch_with_measurement
    )
    start_kwargs = (
        {} if kind in (MemoryShare, NodeSessions) else {"specs": make_specs(spark)}
    )
    if kind is AlertLog:
        start_kwargs |= {
            "rules": ThresholdRules(
                make_df(spark, [(1, LOAD, None, None, 5.0, 1)], THRESHOLD_RULE_SCHEMA)
            ),
            "partitions": [0],
        }
    stream = ParquetTopic(str(input_dir), {"maxFilesPerTrigger": "1"}).stream(spark)
    schedule = Schedule(f"{tmp_path}/progress", drain=True)
    kind(spark, str(table_dir)).start(
        stream, schedule=schedule, **start_kwargs
    ).awaitTermination()
    del bytes_written[changes.FAN_IN]
    assert len(bytes_written) == 19 and max(bytes_written[2:]) < 1.25 * bytes_written[2]
