"""Time-series aggregates that are updated incrementally as samples arrive, including incomplete hours.

A sample is accepted by comparing its event time with its arrival time, independently of the rest of the stream.
Clock skew on one node therefore can't cause other samples to be dropped, and batch boundaries don't affect results.
Each micro-batch appends partial aggregates to a ``ChangeLog``, which merges them on read, so no hour is ever finalized.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftmetrics.functions.clock import HOUR, MINUTE, floor_time
from shiftmetrics.functions.indicators import LOAD, MEMORY_FREE, MEMORY_USED
from shiftmetrics.functions.statistics import combined_statistics, summary_statistics
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.hourly import aggregate_samples_hourly
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lines import arrived_within, parse_samples
from shiftmetrics.schemas import (
    BATCH_VIEW_SCHEMA,
    MESSAGE_ORDER,
    MESSAGE_POSITION_SCHEMA,
    SAMPLE_SCHEMA,
    VIEW_KEY,
)
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.changes import TIME_SERIES_RUN, ChangeLog
from shiftmetrics.stores.table import BatchLog
from shiftmetrics.streaming.runner import Schedule, start, fan_out
from shiftmetrics.workspace import new_folder_path

# Default maximum difference, in seconds, between a sample's event time and its arrival time.
TOLERANCE = 2 * HOUR


class LiveHourlyView(ChangeLog):
    """Streaming version of the nightly batch view. Samples outside the tolerance are quarantined in ``set_aside``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            f"{path}/hours",
            BATCH_VIEW_SCHEMA,
            self._add_up,
            ["fecha", "nodo"],
            TIME_SERIES_RUN,
        )
        self.set_aside = BatchLog(spark, f"{path}/set-aside", SAMPLE_SCHEMA)

    def start(
        self,
        metric_stream: DataFrame,
        specs: Specs,
        schedule: Schedule,
        tolerance: int = TOLERANCE,
    ) -> StreamingQuery:
        """Start a query that appends each micro-batch's hourly aggregates to the change log."""
        is_on_time = arrived_within(tolerance)

        def write_hourly_stats(samples: DataFrame, batch_id: str) -> None:
            hourly_stats = specs.label(
                aggregate_samples_hourly(samples.filter(is_on_time)), at="hour"
            )
            self.write_batch(
                hourly_stats.withColumn("fecha", hour_label("hour")), batch_id
            )

        def quarantine_samples(samples: DataFrame, batch_id: str) -> None:
            self.set_aside.write_batch(samples.filter(~is_on_time), batch_id)

        return start(
            parse_samples(metric_stream),
            fan_out([write_hourly_stats, quarantine_samples]),
            schedule,
        )

    def rows(self) -> DataFrame:
        """Return the current statistics for every hour."""
        return self.read()

    @staticmethod
    def _add_up(partial_stats: DataFrame) -> DataFrame:
        return partial_stats.groupBy(*VIEW_KEY).agg(*combined_statistics())


class SlidingGroupLoad(ChangeLog):
    """Load per group over one-hour windows that slide every 15 minutes.

    Aggregates are stored in 15-minute buckets, and four buckets are merged into a window on read. There is no
    watermark, so a topic partition may lag arbitrarily far behind the others.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "quarter timestamp, grupo string, min double, avg double, max double, count bigint"
        super().__init__(
            spark, path, schema, self._add_up, ["quarter", "grupo"], TIME_SERIES_RUN
        )

    def start(
        self,
        metric_stream: DataFrame,
        specs: Specs,
        schedule: Schedule,
        tolerance: int = TOLERANCE,
    ) -> StreamingQuery:
        """Start a query that aggregates load samples by group and 15-minute bucket."""

        def write_bucket_stats(samples: DataFrame, batch_id: str) -> None:
            buckets = samples.groupBy(
                floor_time("ts", 15 * MINUTE).alias("quarter"), "grupo"
            )
            self.write_batch(buckets.agg(*summary_statistics()), batch_id)

        load_samples = parse_samples(metric_stream, indicators=[LOAD])
        valid_samples = load_samples.filter(
            F.col("valor").isNotNull() & arrived_within(tolerance)
        )
        return start(specs.with_group(valid_samples), write_bucket_stats, schedule)

    def rows(self) -> DataFrame:
        """Return the statistics for every non-empty window, including incomplete ones."""
        windows = self.read().groupBy(
            F.window("quarter", "60 minutes", "15 minutes"), "grupo"
        )
        window_stats = windows.agg(*combined_statistics())
        return window_stats.select(
            F.col("window.start").alias("window_start"), "grupo", "avg", "max", "count"
        )

    @staticmethod
    def _add_up(partial_stats: DataFrame) -> DataFrame:
        return partial_stats.groupBy("quarter", "grupo").agg(*combined_statistics())


class MemoryShare(ChangeLog):
    """Used and free memory samples, which nodes send separately, matched on node and timestamp (to the second).

    Unmatched samples stay in the table, so the two may arrive in any order and any number of micro-batches apart.
    """

    def __init__(self, spark: SparkSession, path: str):
        sample_type = f"struct<{MESSAGE_POSITION_SCHEMA}, valor double>"
        schema = f"nodo string, ts timestamp, used {sample_type}, free {sample_type}"
        super().__init__(
            spark, path, schema, self._pair, ["nodo", "ts"], TIME_SERIES_RUN
        )

    def start(
        self, metric_stream: DataFrame, schedule: Schedule, tolerance: int = TOLERANCE
    ) -> StreamingQuery:
        """Start a query that stores memory samples. Deduplication keeps the first sample in message order."""

        def build_sample_struct(indicator: str) -> Column:
            return F.when(
                F.col("indicador") == indicator, F.struct(*MESSAGE_ORDER, "valor")
            )

        samples = parse_samples(metric_stream, indicators=[MEMORY_USED, MEMORY_FREE])
        valid_samples = samples.filter(
            F.col("valor").isNotNull() & arrived_within(tolerance)
        ).withColumns(
            {
                "used": build_sample_struct(MEMORY_USED),
                "free": build_sample_struct(MEMORY_FREE),
            }
        )
        return start(valid_samples, self.write_batch, schedule)

    def rows(self) -> DataFrame:
        """Return the matched used/free pairs with their ``used_percent``."""
        used = F.col("used.valor")
        free = F.col("free.valor")
        percent = F.try_divide(100 * used, used + free)
        pairs = self.read().filter(used.isNotNull() & free.isNotNull())
        return pairs.select(
            "nodo",
            "ts",
            used.alias("used"),
            free.alias("free"),
            percent.alias("used_percent"),
        )

    @staticmethod
    def _pair(samples: DataFrame) -> DataFrame:
        return samples.groupBy("ts", "nodo").agg(
            F.min("used").alias("used"), F.min("free").alias("free")
        )


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric topic into continuously updated hourly statistics and return them."""
    data = DataFolder(spark, data_dir)
    view = LiveHourlyView(spark, new_folder_path(spark, "live-hours"))
    specs = data.specs()
    view.start(
        data.stream("metric_messages"), specs, Schedule.drain_afresh(spark)
    ).awaitTermination()
    return view.rows()


def stream_sliding_group_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric topic and return the load per group over one-hour windows that slide every 15 minutes."""
    data = DataFolder(spark, data_dir)
    table = SlidingGroupLoad(spark, new_folder_path(spark, "group-load"))
    specs = data.specs()
    table.start(
        data.stream("metric_messages"), specs, Schedule.drain_afresh(spark)
    ).awaitTermination()
    return table.rows()


def stream_memory_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the used and free memory samples and return memory usage percentages."""
    table = MemoryShare(spark, new_folder_path(spark, "memory-share"))
    table.start(
        DataFolder(spark, data_dir).stream("metric_messages"),
        Schedule.drain_afresh(spark),
    ).awaitTermination()
    return table.rows()
