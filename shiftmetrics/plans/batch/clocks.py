"""Clock skew correction for nodes, using the broker's clock as the reference.

Samples normally reach the topic almost immediately, so a node's clock offset is estimated as its negated median
arrival delay. The median is robust to late-arriving samples.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOUR, add_seconds, floor_time, seconds_between
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.hourly import aggregate_samples_hourly
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.quantiles import rank_values, value_at
from shiftmetrics.plans.batch.repair import write_new_view
from shiftmetrics.schemas import BATCH_VIEW_SCHEMA
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import new_folder_path


def estimate_offsets(samples: DataFrame, min_samples: int = 10) -> DataFrame:
    """Estimate each node's ``offset_seconds``: positive if its clock runs ahead, 0 with fewer than ``min_samples``."""
    delays = rank_values(
        samples.withColumn("delay", seconds_between("ts", "msg_time")),
        ["nodo"],
        ["delay"],
    )
    median_delay = value_at("delay", F.ceil(F.col("total") / 2))
    offset = F.when(F.max("total") >= min_samples, -median_delay).otherwise(0)
    return delays.groupBy("nodo").agg(offset.alias("offset_seconds"))


def rebuild_hourly_rows(
    samples: DataFrame, offsets: DataFrame, specs: Specs, destination: str
) -> DataFrame:
    """Recompute the hourly rows from skew-corrected timestamps, write them to a new batch view, and return them.

    Each row includes its node's ``offset_seconds`` and the number of samples that ``moved`` into it from another hour.
    """
    corrected_ts = add_seconds("ts", -F.col("offset_seconds"))
    hour_changed = floor_time(corrected_ts, HOUR) != floor_time("ts", HOUR)
    corrected = (
        Lookup.of(offsets, "nodo")
        .attach(samples, "inner")
        .withColumns({"moves": hour_changed, "ts": corrected_ts})
    )
    hourly = aggregate_samples_hourly(
        corrected,
        F.max("offset_seconds").alias("offset_seconds"),
        F.count_if("moves").alias("moved"),
    )
    labelled = specs.label(hourly, at="hour").withColumn("fecha", hour_label("hour"))
    view = write_new_view(
        labelled,
        destination,
        f"{BATCH_VIEW_SCHEMA}, offset_seconds bigint, moved bigint",
    )
    return view.drop("window_day")


def clock_skew_correction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each node's clock offset and recompute its hourly rows from the corrected timestamps.

    Results are written to ``offsets`` and ``view`` under the new folder ``output``, or in the shared folder by default.
    """
    data = DataFolder(spark, data_dir)
    output_dir = output or new_folder_path(spark, "corrected-clocks")
    estimate_offsets(data.samples()).write.parquet(f"{output_dir}/offsets")
    return rebuild_hourly_rows(
        data.samples(),
        spark.read.parquet(f"{output_dir}/offsets"),
        data.specs(),
        f"{output_dir}/view",
    )
