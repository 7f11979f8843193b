"""Current-state tables maintained by streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lines import arrival_delay_micros, parse_samples
from shiftmetrics.operators.records import latest_group, parse_node_records
from shiftmetrics.schemas import MESSAGE_ORDER, MESSAGE_POSITION_SCHEMA, SERIES_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.changes import ChangeLog
from shiftmetrics.streaming.runner import Schedule, start
from shiftmetrics.workspace import new_folder_path


class NodeGroupTable(ChangeLog):
    """The current group, last update time and record count for each node."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "servidor_nombre string, servidor_grupo string, updated_at timestamp, records bigint"
        super().__init__(spark, path, schema, self._newest, sort_by=["servidor_nombre"])

    def start(self, spec_stream: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Consume the spec topic. The state store keeps one row per node, so replayed batches are not double-counted."""
        node_groups_df = (
            parse_node_records(spec_stream)
            .groupBy(F.col("nodo").alias("servidor_nombre"))
            .agg(
                latest_group().alias("servidor_grupo"),
                F.max("msg_time").alias("updated_at"),
                F.count("*").alias("records"),
            )
        )
        return start(node_groups_df, self.write_batch, schedule, stateful=True)

    def rows(self) -> DataFrame:
        """Return the latest record for each node."""
        return self.read()

    @staticmethod
    def _newest(versions_df: DataFrame) -> DataFrame:
        latest_record = F.max(
            F.struct("updated_at", "records", "servidor_grupo")
        ).alias("newest")
        return (
            versions_df.groupBy("servidor_nombre")
            .agg(latest_record)
            .select("servidor_nombre", "newest.*")
        )


class LatestValueTable(ChangeLog):
    """The latest value of each series. Late samples never overwrite newer ones, and inactive series are retained."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"nodo string, indicador string, grupo string, ts timestamp, valor double, {MESSAGE_POSITION_SCHEMA}"
        super().__init__(spark, path, schema, self._newest, sort_by=SERIES_KEY)

    def start(
        self,
        metric_stream: DataFrame,
        specs: Specs,
        schedule: Schedule,
        max_ahead: int = 600,
    ) -> StreamingQuery:
        """Consume the metric topic and upsert the latest value of each series.

        Samples with an event time more than ``max_ahead`` seconds after their arrival are dropped. Otherwise,
        a sample from a skewed clock would block updates to its series until that time.
        """

        def upsert_batch(samples_df: DataFrame, batch: str) -> None:
            self.write_batch(
                self._newest(specs.with_group(samples_df, default=None)), batch
            )

        is_valid = F.col("valor").isNotNull() & (
            arrival_delay_micros() >= -max_ahead * 1_000_000
        )
        return start(
            parse_samples(metric_stream).filter(is_valid), upsert_batch, schedule
        )

    def rows(self) -> DataFrame:
        """Return the latest values without metadata columns."""
        return self.read().select(*SERIES_KEY, "grupo", "ts", "valor")

    @staticmethod
    def _newest(samples_df: DataFrame) -> DataFrame:
        latest_sample = F.max(F.struct("ts", *MESSAGE_ORDER, "valor", "grupo")).alias(
            "newest"
        )
        return (
            samples_df.groupBy(*SERIES_KEY)
            .agg(latest_sample)
            .select(*SERIES_KEY, "newest.*")
        )


def stream_node_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the spec topic into a table of current node groups and return its rows."""
    table = NodeGroupTable(spark, new_folder_path(spark, "node-groups"))
    table.start(
        DataFolder(spark, data_dir).stream("spec_messages"),
        Schedule.drain_afresh(spark),
    ).awaitTermination()
    return table.rows()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric topic into a table of the latest value per series and return its rows."""
    data = DataFolder(spark, data_dir)
    table = LatestValueTable(spark, new_folder_path(spark, "latest-values"))
    specs = data.specs()
    table.start(
        data.stream("metric_messages"), specs, Schedule.drain_afresh(spark)
    ).awaitTermination()
    return table.rows()
