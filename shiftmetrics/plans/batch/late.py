"""Incremental batch view updates for late-arriving samples that missed their nightly run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import window_day
from shiftmetrics.functions.statistics import combined_statistics
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.operators.hourly import (
    select_most_complete_rows,
    aggregate_samples_hourly,
    view_rows,
)
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lines import missed_cutoff, parse_samples
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.schemas import SERIES_KEY, STATISTICS, VIEW_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.views import BatchView
from shiftmetrics.workspace import (
    materialize,
    materialize_with_metrics,
    new_folder_path,
)

_SERIES_HOUR_KEY = ("fecha", *SERIES_KEY)


def merge_late_samples(
    metric_messages: DataFrame, specs: Specs, view: BatchView
) -> DataFrame:
    """Upsert unprocessed late samples into ``view`` and return the changed rows with their ``action``.

    Stored statistics are combined with those of the late samples, so the topic need not retain the on-time
    ones. A sample is unprocessed if it arrived after the ``last_arrival`` high-water mark of its series and hour.
    The merge is therefore idempotent and skips samples that a delayed nightly run already included. It also means
    each merge must receive a prefix of the topic, never a later range before an earlier one.

    Changed hours get the same rows as a full rebuild would produce with the current groups and shifts.
    """
    view.finish_interrupted_merge()
    existing_rows, new_samples = _compare_with_view(
        parse_samples(metric_messages).filter(missed_cutoff()), view
    )
    # An hour's statistics are the same for every shift, so keep only one row per series and hour.
    hourly = (
        select_most_complete_rows(existing_rows, ties_by=["last_arrival"])
        .unionByName(aggregate_samples_hourly(new_samples), allowMissingColumns=True)
        .groupBy("hour", *SERIES_KEY)
        .agg(
            F.when(F.bool_or(F.col("samples").isNull()), "update")
            .otherwise("insert")
            .alias("action"),
            F.sum("samples").alias("late_samples"),
            *combined_statistics(),
            F.max("last_arrival").alias("last_arrival"),
        )
        .filter(F.col("late_samples") > 0)
        .withColumns({"fecha": hour_label("hour"), "window_day": window_day("hour")})
    )
    merged = materialize(specs.label(hourly, at="hour"))
    changed_keys = Lookup.of(
        merged.select(*_SERIES_HOUR_KEY), *_SERIES_HOUR_KEY, salts=1
    )
    view.merge(
        merged,
        lambda target, updates: changed_keys.attach(target, "left_anti").unionByName(
            updates
        ),
    )
    return merged.select(*VIEW_KEY, "action", "late_samples", *STATISTICS)


def _compare_with_view(
    late_samples: DataFrame, view: BatchView
) -> tuple[DataFrame, DataFrame]:
    """Return the existing rows for series hours with late samples, and the late samples not yet included in them."""
    late_samples = late_samples.withColumn("fecha", hour_label("ts"))
    late_samples, metrics = materialize_with_metrics(
        late_samples, days=F.collect_set(window_day("ts"))
    )
    late_keys = Lookup.of(
        late_samples.select(*_SERIES_HOUR_KEY).distinct(), *_SERIES_HOUR_KEY, salts=1
    )
    existing_rows = materialize(
        late_keys.attach(view.read(metrics["days"]), "left_semi")
    )
    watermarks = existing_rows.groupBy(*_SERIES_HOUR_KEY).agg(
        F.max("last_arrival").alias("counted_until")
    )
    is_processed = F.col("msg_time") <= F.col("counted_until")
    return existing_rows, Lookup.of(watermarks, *_SERIES_HOUR_KEY, salts=1).attach(
        late_samples, "left_anti", where=is_processed
    )


def batch_view_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a view from the on-time samples, merge in the late ones, and return the changed rows."""
    data = DataFolder(spark, data_dir)
    view = BatchView(spark, new_folder_path(spark, "batch-view"))
    messages = data.read("metric_messages")
    specs = data.specs()
    view.replace_partitions(
        view_rows(parse_samples(messages).filter(~missed_cutoff()), specs)
    )
    return merge_late_samples(messages, specs, view)
