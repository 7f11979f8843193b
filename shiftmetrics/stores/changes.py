"""An append-only, merge-on-read table for streams, so write cost scales with the size of the micro-batch."""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftmetrics import files

# Tiered compaction: every 16th batch merges in the previous 15 batches, every 256th the previous 255, and so on.
FAN_IN = 16
# Compaction limit for tables that grow over time: about two hours of batches, with each row written at most 3 times.
TIME_SERIES_RUN = FAN_IN**2

_COMPLETE = "_COMPLETE"


class ChangeLog:
    """A change log with one Parquet directory per micro-batch, merged into table rows by ``fold`` on read.

    ``fold`` must be associative and commutative, like a sum, a maximum or an interval union: its result cannot depend
    on the order or number of earlier partial merges. Filters on its grouping columns are still pushed down to the scan.

    Up to ``longest_run`` consecutive batches are compacted into one directory as the stream runs. A superseded
    directory is ignored from then on, and is deleted one batch later if this process wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str],
        longest_run: float = float("inf"),
    ):
        self.spark, self.path = spark, path
        self._schema = StructType.fromDDL(schema)
        self._fold = fold
        self._sort_by = sort_by
        self._longest_run = longest_run
        self._written: dict[str, files.ScratchDirectory] = {}

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table's current rows, or its rows prior to batch ``before``, which must be the latest batch."""
        return self._fold(self._scan(list(self.folders(before).values()))).select(
            *self._schema.names
        )

    def write_batch(self, changes: DataFrame, batch: str) -> None:
        """Append a micro-batch's changes idempotently, skipping the write if the batch is already committed."""
        active_dirs = self.folders()
        if batch in active_dirs:
            return
        for superseded_batch in self._written.keys() - active_dirs.keys():
            self._written.pop(superseded_batch).remove()

        changes = changes.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )
        if dirs_to_compact := [
            batch_dir
            for name, batch_dir in active_dirs.items()
            if self._takes_in(batch, name)
        ]:
            changes = self._fold(self._scan(dirs_to_compact).union(changes)).select(
                *self._schema.names
            )
        batch_dir = files.ScratchDirectory(self.spark, self.path, prefix=f"{batch}.")
        changes.sortWithinPartitions(*self._sort_by).write.parquet(batch_dir.path)
        files.touch(self.spark, f"{batch_dir.path}/{_COMPLETE}")
        self._written[batch] = batch_dir

    def folders(self, before: str | None = None) -> dict[str, str]:
        """Return the committed directories that together contain each change exactly once, keyed by batch name."""
        active_dirs, last_selected = {}, None
        for batch_dir in sorted(
            files.list_directory(self.spark, self.path), reverse=True
        ):
            batch = posixpath.basename(batch_dir).rpartition(".")[0]
            is_superseded = last_selected is not None and self._takes_in(
                last_selected, batch
            )
            if (
                batch != before
                and not is_superseded
                and files.exists(self.spark, f"{batch_dir}/{_COMPLETE}")
            ):
                active_dirs[batch], last_selected = batch_dir, batch
        return active_dirs

    def _takes_in(self, batch: str, other_batch: str) -> bool:
        (stream, _, batch_id), (other_stream, _, other_batch_id) = batch.rpartition(
            "-"
        ), other_batch.rpartition("-")
        span = 1
        while (
            span * FAN_IN <= min(int(batch_id), self._longest_run)
            and int(batch_id) % (span * FAN_IN) == 0
        ):
            span *= FAN_IN
        return (
            stream == other_stream and 0 <= int(batch_id) - int(other_batch_id) < span
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(self._schema).parquet(*paths)
        return self.spark.range(0).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in self._schema)
        )
