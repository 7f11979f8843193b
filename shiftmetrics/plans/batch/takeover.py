"""Migrate a batch view that a legacy job appended to a single unpartitioned directory."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import window_day
from shiftmetrics.functions.time_labels import parse_hour_label
from shiftmetrics.plans.batch.nightly import DEFAULT_RUN_TIME, run_nightly
from shiftmetrics.schemas import BATCH_VIEW_SCHEMA
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.table import PartitionedTable
from shiftmetrics.stores.views import BatchView
from shiftmetrics.workspace import new_folder_path

log = logging.getLogger(__name__)

_MIN_MAX_COLUMNS = ("min", "max")
_QUARANTINE_SCHEMA = (
    BATCH_VIEW_SCHEMA.replace("min double", "min string").replace(
        "max double", "max string"
    )
    + ", reason string"
)


class ImportReport(NamedTuple):
    """Counts of the rows imported and quarantined (``set_aside``) by an import.

    ``inverted`` rows were imported with min greater than max, which can happen if a job compared values as strings.
    ``superseded`` rows were skipped because their day has already been computed in the new view.
    """

    imported: int
    set_aside: int
    inverted: int
    superseded: int


def import_flat_view(
    legacy_rows: DataFrame, view: BatchView, quarantine_path: str
) -> ImportReport:
    """Import rows with numeric or string ``min`` and ``max`` columns into ``view``, without merging or repairing them.

    Rows with an invalid hour label or an unparseable min or max go to ``quarantine_path``, partitioned by ``reason``.
    Whole day partitions are overwritten, so the import is idempotent.
    """
    numeric_columns = {
        name: F.col(name).try_cast("double") for name in _MIN_MAX_COLUMNS
    }
    reason = F.when(F.col("window_day").isNull(), "fecha")
    for name, numeric_column in numeric_columns.items():
        reason = reason.when(F.col(name).isNotNull() & numeric_column.isNull(), name)
    validated = legacy_rows.withColumn(
        "window_day", window_day(parse_hour_label("fecha"))
    ).withColumn("reason", reason)

    computed_days = (
        view.read().filter("last_arrival IS NOT NULL").select("window_day").distinct()
    )
    is_valid = F.col("reason").isNull()
    is_superseded = F.col("window_day").isin(
        [day for (day,) in computed_days.collect()]
    )
    should_import = is_valid & ~is_superseded
    imported = validated.filter(should_import).withColumns(
        numeric_columns | {"last_arrival": F.lit(None).cast("timestamp")}
    )
    view.replace_partitions(view.clustered(imported))
    rejected = validated.filter(~is_valid).withColumns(
        {name: F.col(name).cast("string") for name in _MIN_MAX_COLUMNS}
    )
    PartitionedTable(
        view.spark, quarantine_path, _QUARANTINE_SCHEMA, ["reason"]
    ).replace_partitions(rejected)

    is_inverted = (numeric_columns["min"] > numeric_columns["max"]) & ~F.isnan(
        numeric_columns["min"]
    )
    counts = validated.agg(
        *map(
            F.count_if,
            (
                should_import,
                ~is_valid,
                should_import & is_inverted,
                is_valid & is_superseded,
            ),
        )
    )
    return ImportReport(*counts.first())


def migrate_legacy_view(
    legacy_rows: DataFrame, data: DataFolder, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Import a legacy view into a new one, run the nightly job on ``data``, and return all rows of the new view."""
    output_dir = new_folder_path(data.spark, "imported")
    view = BatchView(data.spark, f"{output_dir}/view")
    log.info("%s", import_flat_view(legacy_rows, view, f"{output_dir}/set-aside"))
    run_nightly(data.read("metric_messages"), data.specs(), view, run_time)
    return view.rows_by_day()
