"""Sessionize the metric stream into periods of continuous reporting per node.

Spark's session windows would emit a session only once it is final, and would sort all samples of a high-volume
node in one task. Here open sessions are visible immediately, and tasks pre-aggregate their samples to one interval
per node and time bucket before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftmetrics.functions.clock import HOUR, seconds_between, steps_since_epoch
from shiftmetrics.operators.lines import arrived_within, parse_samples
from shiftmetrics.operators.ordered import before
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.changes import ChangeLog
from shiftmetrics.streaming.runner import Schedule, start
from shiftmetrics.workspace import new_folder_path


class NodeSessions(ChangeLog):
    """Per-node sessions, which end after more than ``gap_seconds`` of inactivity."""

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 2 * HOUR):
        schema = "nodo string, first_ts timestamp, last_ts timestamp, samples bigint"
        super().__init__(
            spark, path, schema, self._joined, sort_by=["nodo", "first_ts"]
        )
        self.gap = gap_seconds

    def start(
        self,
        metric_stream: DataFrame,
        schedule: Schedule,
        tolerance_seconds: int = 48 * HOUR,
    ) -> StreamingQuery:
        """Sessionize the samples that arrive within ``tolerance_seconds`` of their event time.

        A late sample may extend an existing session or merge two sessions.
        """

        def write_intervals(samples_df: DataFrame, batch: str) -> None:
            intervals_df = samples_df.groupBy(
                "nodo", steps_since_epoch("ts", self.gap)
            ).agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("samples"),
            )
            self.write_batch(intervals_df, batch)

        return start(
            parse_samples(metric_stream).filter(arrived_within(tolerance_seconds)),
            write_intervals,
            schedule,
        )

    def rows(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.read()

    def _joined(self, intervals_df: DataFrame) -> DataFrame:
        """Merge each node's intervals that overlap or are at most ``self.gap`` seconds apart."""
        node_window = Window.partitionBy("nodo").orderBy("first_ts")
        idle_seconds = seconds_between(
            F.max("last_ts").over(before(node_window)), "first_ts"
        )
        return (
            intervals_df.withColumn(
                "begins_at",
                F.when(
                    idle_seconds.isNull() | (idle_seconds > self.gap), F.col("first_ts")
                ),
            )
            .withColumn("session", F.max("begins_at").over(node_window))
            .groupBy("nodo", F.col("session").alias("first_ts"))
            .agg(F.max("last_ts").alias("last_ts"), F.sum("samples").alias("samples"))
        )


def stream_node_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the metric stream by node and return the sessions."""
    table = NodeSessions(spark, new_folder_path(spark, "node-sessions"))
    table.start(
        DataFolder(spark, data_dir).stream("metric_messages"),
        Schedule.drain_afresh(spark),
    ).awaitTermination()
    return table.rows()
