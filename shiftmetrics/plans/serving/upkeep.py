"""Speed view maintenance: small-file compaction, row expiry and outage detection."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.files import ScratchDirectory
from shiftmetrics.functions.clock import HOUR, floor_time, timestamp_literal
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.hourly import with_hour
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.ordered import find_time_gaps
from shiftmetrics.schemas import SERIES_KEY, UNASSIGNED
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.views import SpeedView
from shiftmetrics.workspace import new_folder_path

log = logging.getLogger(__name__)

_COPIED = "copied"


def compact_speed_rows(
    speed_rows: DataFrame, destination: str, *, drop_repeats: bool = False
) -> SpeedView:
    """Compact speed rows into a new view with a few files per hour instead of a directory per micro-batch.

    ``drop_repeats`` deduplicates stores from legacy jobs, which wrote duplicate rows whenever they replayed a batch.
    Those rows have no message ID, so lines that really were sent twice are deduplicated too.
    """
    view = SpeedView(speed_rows.sparkSession, destination)
    output_rows = view.placed(speed_rows).withColumn("batch", F.lit("compacted"))
    view.create(view.clustered(output_rows.distinct() if drop_repeats else output_rows))
    return view


def find_outages(
    speed_rows: DataFrame, longer_than: int = HOUR, until: datetime | None = None
) -> DataFrame:
    """Find gaps of more than ``longer_than`` seconds in which an entire group has no samples.

    An outage in one group suggests a network or power failure; an outage in all groups suggests a streaming job
    failure. Outages still ongoing at ``until`` have a null ``resumed_at``. ``until`` defaults to the view's latest
    timestamp; set it explicitly if clock skew could put timestamps far in the future.
    """
    samples = speed_rows.fillna({"grupo": UNASSIGNED}).withColumnRenamed("fecha", "ts")
    max_ts_df = samples.agg(F.max(F.unix_micros("ts")))
    end_time = (
        timestamp_literal(until)
        if until
        else F.timestamp_micros(F.lit(max_ts_df.first()[0] or 0))
    )
    return find_time_gaps(
        samples.filter(F.col("ts") <= end_time), ["grupo"], longer_than, until=end_time
    )


class ExpiryReport(NamedTuple):
    """Counts of rows removed and retained by an expiry run."""

    removed: int
    kept: int


class SpeedViewCopy:
    """A working copy of speed rows that supports deletes, stored in a new directory under ``parent``.

    It uses the speed view layout, so the streaming job can resume writing to it.
    """

    def __init__(self, speed_rows: DataFrame, parent: str):
        spark = speed_rows.sparkSession
        self._folder = ScratchDirectory(spark, parent)
        self.path = self._folder.path
        self._view = SpeedView(spark, self.path)
        self._view.write_batch(speed_rows, _COPIED)

    def rows(self) -> DataFrame:
        """Return the rows currently in the copy."""
        return self._view.rows()

    def expire(self, batch_rows: DataFrame) -> ExpiryReport:
        """Delete the rows whose series and hour are covered by the batch view.

        Fully covered hour partitions are dropped, partially covered ones are rewritten, and the rest are unchanged.
        """
        rows = self._view.read().withColumn("hour", floor_time("fecha", HOUR))
        start, end = (
            rows.select("hour")
            .distinct()
            .agg(F.min(hour_label("hour")), F.max(hour_label("hour")))
            .first()
        )
        hours = (
            with_hour(batch_rows.filter(F.col("fecha").between(start, end)))
            .select(*SERIES_KEY, "hour")
            .distinct()
        )
        flagged = Lookup.of(
            hours.withColumn("covered", F.lit(True)), *SERIES_KEY, "hour", salts=1
        ).attach(rows)

        partition = F.format_string(
            "window_day=%s/clock_hour=%d",
            F.col("window_day").cast("string"),
            "clock_hour",
        )
        is_retained = F.col("covered").isNull()
        by_hour = flagged.groupBy(partition.alias("folder"))
        counts = by_hour.agg(
            F.count("covered").alias("removed"), F.count_if(is_retained).alias("kept")
        ).collect()
        partitions_to_rewrite = [
            row.folder for row in counts if row.removed and row.kept
        ]
        if partitions_to_rewrite:
            self._view.write_batch(
                flagged.filter(partition.isin(partitions_to_rewrite) & is_retained),
                _COPIED,
            )
        self._folder.remove_entries(
            {tuple(row.folder.split("/")) for row in counts if not row.kept}
        )
        return ExpiryReport(
            sum(row.removed for row in counts), sum(row.kept for row in counts)
        )


def speed_view_compact(
    spark: SparkSession, data_dir: str, drop_repeats: bool = False
) -> DataFrame:
    """Compact the stored speed view into a few files clustered for lookups, preserving every row by default."""
    speed_rows = DataFolder(spark, data_dir).read("speed_store")
    return compact_speed_rows(
        speed_rows, new_folder_path(spark, "speed-view"), drop_repeats=drop_repeats
    ).rows()


def speed_view_outages(
    spark: SparkSession,
    data_dir: str,
    longer_than: int = HOUR,
    until: datetime | None = None,
) -> DataFrame:
    """Find periods when entire groups are missing from the speed view, making lookups unreliable."""
    return find_outages(
        DataFolder(spark, data_dir).read("speed_store"), longer_than, until
    )


def speed_view_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows covered by the batch view from a copy of the speed view and return the remaining rows."""
    data = DataFolder(spark, data_dir)
    view_copy = SpeedViewCopy(
        data.read("speed_store"), new_folder_path(spark, "speed-view")
    )
    log.info("removed %d rows, kept %d", *view_copy.expire(data.read("batch_store")))
    return view_copy.rows()
