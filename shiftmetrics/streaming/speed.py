"""The speed layer: every sample, labelled with its group and shift, stored as soon as it arrives.

Unlike the batch view, the speed view leaves a missing group or shift null.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lines import parse_samples
from shiftmetrics.operators.timeline import SpecTimeline
from shiftmetrics.schemas import (
    MESSAGE_ID,
    MESSAGE_ORDER,
    MESSAGE_POSITION_SCHEMA,
    SERIES_KEY,
    SPEED_COLUMNS,
    SPEED_VIEW_SCHEMA,
)
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.sources.topics import Topic
from shiftmetrics.stores.changes import TIME_SERIES_RUN, ChangeLog
from shiftmetrics.stores.connector import DELIVERED_COLUMNS, ConnectorStore
from shiftmetrics.stores.console import print_batch
from shiftmetrics.stores.views import SpeedView
from shiftmetrics.streaming.replay import replay
from shiftmetrics.streaming.runner import BatchHandler, Schedule, start, fan_out
from shiftmetrics.workspace import new_folder_path


def start_speed_view(
    metric_stream: DataFrame,
    specs: Specs,
    sinks: Sequence[BatchHandler],
    schedule: Schedule,
) -> StreamingQuery:
    """Append the labelled samples to every sink: a ``SpeedView``, a ``ConnectorStore``, the console.

    Sinks get each row with its message's place in the topic. The stream has no state, and no sample is dropped
    for being late.
    """
    labelled = specs.label(parse_samples(metric_stream), at="ts", default=None)
    rows = labelled.withColumnRenamed("ts", "fecha").select(
        *SPEED_COLUMNS, *MESSAGE_ORDER
    )
    return start(rows, fan_out(sinks), schedule)


def start_refreshing_speed_view(
    metric_stream: DataFrame,
    spec_topic: Topic,
    sinks: Sequence[BatchHandler],
    schedule: Schedule,
) -> StreamingQuery:
    """Like ``start_speed_view``, with the labels that were published when each sample's message arrived.

    The running stream takes in new spec messages before each batch. Since labels depend only on message
    times, neither later specs nor batch boundaries nor replays can change a row.
    """
    deliver, timeline, known_extent = fan_out(sinks), None, None

    def label_batch(samples: DataFrame, batch: str) -> None:
        nonlocal timeline, known_extent
        messages = spec_topic.read(metric_stream.sparkSession)
        extent = messages.agg(F.count("*"), F.max(F.unix_micros("msg_time"))).first()
        if extent != known_extent:
            timeline, known_extent = SpecTimeline(messages), extent
        grouped = timeline.with_group(
            samples.withColumnRenamed("ts", "fecha"), known_at="msg_time"
        )
        labelled = timeline.per_shift(grouped, at="fecha", known_at="msg_time")
        deliver(labelled.select(*SPEED_COLUMNS, *MESSAGE_ORDER), batch)

    return start(parse_samples(metric_stream), label_batch, schedule)


class KeyedSpeedView(ChangeLog):
    """A speed view with one row per series, second and shift, in which a resent sample replaces the original.

    Rows remember their message's place in the topic, so an older message never overwrites a newer one,
    whatever the order of the batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SPEED_VIEW_SCHEMA}, {MESSAGE_POSITION_SCHEMA}"
        super().__init__(
            spark, path, schema, self._last_sent, ["nodo", "fecha"], TIME_SERIES_RUN
        )

    def start(
        self, metric_stream: DataFrame, specs: Specs, schedule: Schedule
    ) -> StreamingQuery:
        """Keep the view up to date from the stream."""
        return start_speed_view(metric_stream, specs, [self.write_batch], schedule)

    def rows(self) -> DataFrame:
        """The view's rows without bookkeeping columns."""
        return self.read().select(*SPEED_COLUMNS)

    @staticmethod
    def _last_sent(rows: DataFrame) -> DataFrame:
        key = ("fecha", "turno", *SERIES_KEY)
        last = F.max(F.struct(*MESSAGE_ORDER, "grupo", "valor"))
        return rows.groupBy(*key).agg(last.alias("last")).select(*key, "last.*")


def speed_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the real-time job over the whole topic into a new speed view and return what it stored."""
    data = DataFolder(spark, data_dir)
    view = SpeedView(spark, new_folder_path(spark, "speed-view"))
    specs = data.specs()
    schedule = Schedule.drain_afresh(spark)
    start_speed_view(
        data.stream("metric_messages"), specs, [view.write_batch], schedule
    ).awaitTermination()
    return view.rows()


def speed_view_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2025, 10, 25)
) -> DataFrame:
    """Rehearse an outage of the real-time job and count what the view holds afterwards, per node and shift.

    The topic is replayed into a folder in two parts. The job stops after the first, is restarted once the
    second has arrived, and is restarted again with nothing new.
    """
    data = DataFolder(spark, data_dir)
    view = SpeedView(spark, new_folder_path(spark, "speed-view"))
    specs = data.specs()
    schedule = Schedule.drain_afresh(spark)
    for topic, _ in replay(
        data.read("metric_messages"), [stop_at - timedelta(microseconds=1)]
    ):
        start_speed_view(
            topic.stream(spark), specs, [view.write_batch], schedule
        ).awaitTermination()
    start_speed_view(
        topic.stream(spark), specs, [view.write_batch], schedule
    ).awaitTermination()
    return (
        view.rows()
        .groupBy("nodo", "turno")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count("valor").alias("stored_values"),
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
        )
    )


def speed_view_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a keyed speed view, where corrections overwrite, and return what it holds."""
    data = DataFolder(spark, data_dir)
    view = KeyedSpeedView(spark, new_folder_path(spark, "keyed-speed-view"))
    specs = data.specs()
    view.start(
        data.stream("metric_messages"), specs, Schedule.drain_afresh(spark)
    ).awaitTermination()
    return view.rows()


def speed_view_spec_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a speed view that follows spec changes without relabelling earlier rows."""
    data = DataFolder(spark, data_dir)
    view = SpeedView(spark, new_folder_path(spark, "speed-view"))
    metrics = data.stream("metric_messages")
    spec_topic = data.topic("spec_messages")
    schedule = Schedule.drain_afresh(spark)
    start_refreshing_speed_view(
        metrics, spec_topic, [view.write_batch], schedule
    ).awaitTermination()
    return view.read().select(*MESSAGE_ID, *SPEED_COLUMNS)


def speed_view_keyed_delivery(
    spark: SparkSession,
    data_dir: str,
    fail_at: datetime = datetime(2025, 10, 25),
    console: bool = False,
) -> DataFrame:
    """Rehearse a failed delivery to an external store, for which files stand in, and return what it holds.

    The topic arrives in two parts. The job fails when it has delivered the first, before Spark has noted that, and so
    delivers it again on its restart. With ``console`` the rows are printed as well.
    """
    data = DataFolder(spark, data_dir)
    schedule = Schedule.drain_afresh(spark)
    store = ConnectorStore("parquet", {"path": new_folder_path(spark, "keyed-store")})
    sinks = [store.write_batch, print_batch] if console else [store.write_batch]

    def drain(topic: Topic, *more: BatchHandler) -> None:
        metrics = topic.stream(spark)
        spec_topic = data.topic("spec_messages")
        start_refreshing_speed_view(
            metrics, spec_topic, [*sinks, *more], schedule
        ).awaitTermination()

    for topic, pause in replay(data.read("metric_messages"), [fail_at]):
        if pause is not None:
            try:
                drain(topic, _fail)
            except StreamingQueryException as error:
                if _RehearsedFailure.__name__ not in str(error):
                    raise
        drain(topic)
    return store.read(spark).select(*DELIVERED_COLUMNS)


class _RehearsedFailure(Exception):
    """Stops a stream on purpose."""


def _fail(rows: DataFrame, batch: str) -> None:
    raise _RehearsedFailure(f"stopping on purpose after batch {batch}")
