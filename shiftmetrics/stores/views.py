"""The serving views: hourly statistics (batch view) and labelled samples (speed view).

Both are partitioned by window day. Both also have read-only support for the legacy unpartitioned Parquet
layout, where ``window_day`` is null and lookups rely on row-group statistics alone.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftmetrics import files
from shiftmetrics.functions.clock import CUTOFF_HOUR, Period, hour_of_day, window_day
from shiftmetrics.functions.time_labels import parse_minute
from shiftmetrics.schemas import (
    BATCH_COLUMNS,
    BATCH_VIEW_SCHEMA,
    MESSAGE_POSITION_SCHEMA,
    SPEED_COLUMNS,
    SPEED_VIEW_SCHEMA,
)
from shiftmetrics.stores.table import PartitionedTable


class BatchView(PartitionedTable):
    """Min, avg, max and count per hour, shift, group, node and indicator.

    ``last_arrival`` is the latest topic arrival time of the samples aggregated in a row. Later merges use it
    as a high-water mark to find the samples that are not yet included.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{BATCH_VIEW_SCHEMA}, last_arrival timestamp, window_day date"
        super().__init__(
            spark, path, schema, partition_by=["window_day"], sort_by=["nodo", "fecha"]
        )

    def rows(self) -> DataFrame:
        """Return the view's rows without metadata columns."""
        return self.read().select(*BATCH_COLUMNS)

    def rows_by_day(self) -> DataFrame:
        """Return the view's rows with their ``window_day``."""
        return self.read().select("window_day", *BATCH_COLUMNS)

    def lookup(self, node: str, hour: str) -> DataFrame:
        """Return the rows that exactly match a node and hour label, reading only that day's partition."""
        try:
            days = [_get_window_day(parse_minute(hour))]
        except ValueError:
            days = []
        day_df = self.read(None if self.is_flat() else days)
        return day_df.filter((F.col("nodo") == node) & (F.col("fecha") == hour)).select(
            *BATCH_COLUMNS
        )


class SpeedView(PartitionedTable):
    """All streamed samples with shift, group and message position, partitioned by hour and micro-batch, sorted by node.

    A view can also use ``share`` to reference day partitions of earlier views without copying their files.
    """

    mostly_distinct = ("valor", "msg_time", "msg_offset")

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SPEED_VIEW_SCHEMA}, {MESSAGE_POSITION_SCHEMA}, window_day date, clock_hour int, batch string"
        super().__init__(
            spark,
            path,
            schema,
            ["window_day", "clock_hour", "batch"],
            sort_by=["nodo", "fecha"],
        )
        self._shared_list = f"{path}/_shared/days"

    def share(self, source_view: "SpeedView", days: Collection[str]) -> None:
        """Include these window days of ``source_view`` by reference. Call only once, and retain the source files."""
        days_by_path = {
            files.qualify_path(
                self.spark, source_view.path
            ): PartitionedTable.partitions(source_view),
            **source_view._shared(),
        }
        if partition_paths := [
            f"{path}/window_day={day}"
            for path in days_by_path
            for day in days_by_path[path]
            if day in days
        ]:
            self.spark.range(0, 1, 1, 1).select(
                F.explode(F.lit(partition_paths))
            ).write.text(self._shared_list)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the view's own and shared rows, optionally restricted to the given partitions."""
        requested_partitions = (
            None if partitions is None else list(map(str, partitions))
        )
        df = super().read(requested_partitions)
        for path, days in self._shared().items():
            shared_partitions = (
                days
                if requested_partitions is None
                else [p for p in requested_partitions if p.partition("/")[0] in days]
            )
            if shared_partitions:
                df = df.union(
                    PartitionedTable.read(
                        SpeedView(self.spark, path), shared_partitions
                    )
                )
        return df

    def partitions(self) -> list[str]:
        """Return the view's own and shared window days as strings."""
        return sorted(set(super().partitions()).union(*self._shared().values()))

    def _shared(self) -> dict[str, list[str]]:
        """Return the shared days, keyed by the path of the view that stores their files."""
        days_by_path = defaultdict(list)
        if files.exists(self.spark, self._shared_list):
            for (partition_path,) in self.spark.read.text(self._shared_list).collect():
                if not files.exists(self.spark, partition_path):
                    raise FileNotFoundError(
                        f"{self.path} shares {partition_path}, which is gone"
                    )
                path, _, day = partition_path.rpartition("/window_day=")
                days_by_path[path].append(day)
        return days_by_path

    def write_batch(self, df: DataFrame, batch: str) -> None:
        """Write a micro-batch idempotently: a replayed batch overwrites its own partitions."""
        # Rebalance to avoid small files: otherwise each task writes one for every hour in which it has a late sample.
        rebalanced_df = self.placed(df).hint("rebalance", "window_day", "clock_hour")
        self.replace_partitions(rebalanced_df.withColumn("batch", F.lit(batch)))

    @staticmethod
    def placed(df: DataFrame) -> DataFrame:
        """Add the day and hour partition columns, plus nulls for message position columns missing from legacy data."""
        missing_fields = (
            field
            for field in StructType.fromDDL(MESSAGE_POSITION_SCHEMA)
            if field.name not in df.columns
        )
        partition_cols = {
            "window_day": window_day("fecha"),
            "clock_hour": hour_of_day("fecha"),
        }
        return df.withColumns(
            partition_cols
            | {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
        )

    def rows(self) -> DataFrame:
        """Return the view's rows without metadata columns."""
        return self.read().select(*SPEED_COLUMNS)

    def lookup(self, node: str, minute: str) -> DataFrame:
        """Return the rows for a node and minute, listing only that hour's partition."""
        timestamp = parse_minute(minute)
        hour_partitions = (
            None
            if self.is_flat()
            else [f"{_get_window_day(timestamp)}/clock_hour={timestamp.hour}"]
        )
        return filter_by_node_and_minute(self.read(hour_partitions), node, minute)


def parse_minute_period(minute: str) -> Period:
    """Parse ``yyyy-MM-ddTHH:mm`` into a one-minute UTC period. Raise ``ValueError`` for invalid input."""
    start = parse_minute(minute)
    return Period(start, start + timedelta(minutes=1))


def filter_by_node_and_minute(speed_df: DataFrame, node: str, minute: str) -> DataFrame:
    """Filter speed view rows from any store by node and minute. Both predicates are pushed down to the source."""
    return speed_df.filter(
        (F.col("nodo") == node) & parse_minute_period(minute).contains("fecha")
    ).select(*SPEED_COLUMNS)


def _get_window_day(timestamp: datetime) -> date:
    return (timestamp - timedelta(hours=CUTOFF_HOUR)).date()
