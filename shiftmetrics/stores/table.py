"""A partitioned Parquet table that supports safe rewrites for retries and reruns."""

import posixpath
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftmetrics import files
from shiftmetrics.workspace import materialize_with_metrics

_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


class UnpartitionedFolderError(ValueError):
    """A job was pointed at a folder of unpartitioned files, which Spark ignores once it has partitions."""


def validate_partitioned_layout(spark: SparkSession, path: str) -> None:
    """Raise ``UnpartitionedFolderError`` if writing partitions to ``path`` would hide existing rows."""
    if files.has_data_files(spark, path):
        raise UnpartitionedFolderError(
            f"{path} holds unpartitioned files; copy them with import-view or compact-speed first"
        )


class PartitionedTable:
    """A plain Parquet table that is written and overwritten at partition granularity.

    Rows are sorted by ``sort_by`` within each file so that lookups skip most row groups. Partition columns
    must have low cardinality (days, hours, hash buckets). Concurrent writers are not supported.
    """

    # High-cardinality columns. Dictionary encoding is disabled, as Parquet would build a dictionary only to discard it.
    mostly_distinct: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._stored_schema = StructType.fromDDL(schema)
        self.columns = self._stored_schema.names
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def is_flat(self) -> bool:
        """Whether the rows lie in unpartitioned files, as older jobs left them. Such a table can only be read."""
        return files.has_data_files(self.spark, self.path)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet.

        If ``partitions`` gives values of the first partition column, only those directories are listed and read.
        """
        return self._scan(self.path, partitions).selectExpr(*self.columns)

    def partitions(self) -> list[str]:
        """Return the stored values of the first partition column as strings."""
        names = map(posixpath.basename, files.list_directory(self.spark, self.path))
        prefix = f"{self.partition_by[0]}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def folder_of(self, partition_value) -> str:
        """Return the directory path for a value of the first partition column."""
        return f"{self.path}/{self.partition_by[0]}={partition_value}"

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, failing if the path already exists."""
        self._write(df, "errorifexists")

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.finish_interrupted_merge()
        self._overwrite(df)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition by the partition and sort columns so that files don't overlap and lookups open few of them.

        Spark samples ``df`` to compute the ranges, so it should be materialized or come directly from a shuffle.
        """
        return df.repartitionByRange(*self.partition_by, *self.sort_by)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``."""
        validate_partitioned_layout(self.spark, self.path)
        self.finish_interrupted_merge()
        (partition_col,) = self.partition_by
        updates_df, metrics = materialize_with_metrics(
            updates_df.select(*self.columns), touched=F.collect_set(partition_col)
        )
        if not metrics["touched"]:
            return

        merged_df = merge_fn(self.read(metrics["touched"]), updates_df)
        # Partition overwrite is not atomic (delete, then rename). Stage a copy to recover from a failure in between.
        staging_dir = files.ScratchDirectory(self.spark, f"{self.path}/_staged")
        self.clustered(merged_df).write.parquet(staging_dir.path)
        files.touch(self.spark, f"{staging_dir.path}/_READY")
        self._publish(staging_dir.path)
        staging_dir.remove()

    def finish_interrupted_merge(self) -> None:
        """Complete any merge that was interrupted while overwriting partitions. Called before every rewrite."""
        for staging_path in files.list_directory(self.spark, f"{self.path}/_staged"):
            if files.exists(self.spark, f"{staging_path}/_READY") and not files.exists(
                self.spark, f"{staging_path}/_PUBLISHED"
            ):
                self._publish(staging_path)

    def _publish(self, staging_path: str) -> None:
        self._overwrite(self._scan(staging_path))
        files.touch(self.spark, f"{staging_path}/_PUBLISHED")

    def _overwrite(self, df: DataFrame) -> None:
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def _scan(self, path: str, partitions: Iterable | None = None) -> DataFrame:
        requested_paths = (
            [path] if partitions is None else map(self.folder_of, partitions)
        )
        if existing_paths := [
            folder for folder in requested_paths if files.exists(self.spark, folder)
        ]:
            read_options = {} if partitions is None else {"basePath": path}
            return (
                self.spark.read.schema(self._stored_schema)
                .options(**read_options)
                .parquet(*existing_paths)
            )
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self._stored_schema
        )
        return self.spark.range(0).select(*null_columns)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        validate_partitioned_layout(self.spark, self.path)
        sorted_df = df.select(*self.columns).sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )
        options |= {
            f"parquet.enable.dictionary#{column}": "false"
            for column in self.mostly_distinct
        }
        # Spark's default INT96 timestamps are slow to write and have no statistics. The type can only be set per session.
        conf = df.sparkSession.conf
        original_timestamp_type = conf.get(_TIMESTAMP_TYPE)
        conf.set(_TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
        try:
            sorted_df.write.partitionBy(*self.partition_by).mode(mode).options(
                **options
            ).parquet(self.path)
        finally:
            conf.set(_TIMESTAMP_TYPE, original_timestamp_type)


class BatchLog(PartitionedTable):
    """A log of streaming output with one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, row_schema: str):
        super().__init__(
            spark, path, f"{row_schema}, batch string", partition_by=["batch"]
        )

    def write_batch(self, df: DataFrame, batch: str) -> None:
        """Write a micro-batch idempotently: a replayed batch overwrites its own partition."""
        self.replace_partitions(df.withColumn("batch", F.lit(batch)))
