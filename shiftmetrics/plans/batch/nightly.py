"""The nightly job: hourly statistics per shift, group, node and indicator, one window day at a time."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import Period, last_window_day
from shiftmetrics.operators.hourly import view_rows
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lines import parse_samples
from shiftmetrics.schemas import BATCH_COLUMNS
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.sources.topics import filter_appended_until
from shiftmetrics.stores.views import BatchView
from shiftmetrics.workspace import new_folder_path

UTC = "UTC"
_MAX_ZONE_OFFSET = timedelta(hours=14)

DEFAULT_RUN_TIME = datetime(2025, 10, 27, 9, 30)
# An on-time run, a rerun one second before the next cutoff, the next night's run, and a run after a skipped night.
DEFAULT_SCHEDULE = (
    datetime(2025, 10, 24, 2, 0, 0),
    datetime(2025, 10, 25, 1, 59, 59),
    datetime(2025, 10, 25, 2, 0, 0),
    datetime(2025, 10, 27, 2, 30, 0),
)


def get_last_closed_day(run_time: datetime | None = None, zone: str = UTC) -> Period:
    """Return the last closed window day as of ``run_time`` (default: now), in the local time of ``zone``.

    A naive ``run_time`` is interpreted as local time in ``zone``.
    """
    run_time = run_time or datetime.now(timezone.utc)
    local_time = run_time.astimezone(ZoneInfo(zone)) if run_time.tzinfo else run_time
    return last_window_day(local_time.replace(tzinfo=None))


def earliest_arrival(
    run_time: datetime, zone: str, max_clock_skew: timedelta
) -> datetime:
    """Return the time from which a run must read the topic, assuming node clocks are at most ``max_clock_skew`` ahead."""
    start = get_last_closed_day(run_time, zone).start.replace(tzinfo=ZoneInfo(zone))
    return start.astimezone(timezone.utc) - max_clock_skew


def summarise_day(
    metric_messages: DataFrame,
    specs: Specs,
    day: Period,
    zone: str = UTC,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build the view rows for samples whose event time is in ``day``, regardless of arrival time.

    Hours, shifts and day boundaries use the local time of ``zone``. When DST ends, both occurrences of
    the repeated hour share a label.
    """
    if zone == UTC:
        return view_rows(
            parse_samples(metric_messages, period=day, strict=strict), specs
        )
    padded_period = Period(day.start - _MAX_ZONE_OFFSET, day.end + _MAX_ZONE_OFFSET)
    samples = parse_samples(metric_messages, period=padded_period, strict=strict)
    return view_rows(
        samples.withColumn("ts", F.from_utc_timestamp("ts", zone)).filter(
            day.contains("ts")
        ),
        specs,
    )


def run_nightly(
    metric_messages: DataFrame,
    specs: Specs,
    view: BatchView,
    run_time: datetime | None = None,
    zone: str = UTC,
    *,
    strict: bool = False,
) -> date:
    """Rebuild only the last closed window day's partition in ``view``, and return that day's date."""
    day = get_last_closed_day(run_time, zone)
    view.replace_partitions(
        view.clustered(summarise_day(metric_messages, specs, day, zone, strict=strict))
    )
    return day.start.date()


def run_backfill(
    metric_messages: DataFrame,
    specs: Specs,
    view: BatchView,
    period: Period | None = None,
) -> None:
    """Rebuild every window day that has samples, optionally limited to ``period``, in a single pass over the topic.

    One sample with a bad timestamp can overwrite a day's partition, so pass ``period`` if the view has older history.
    """
    view.replace_partitions(
        view.clustered(view_rows(parse_samples(metric_messages, period=period), specs))
    )


def batch_view_daily(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the nightly job against a new view and return the stored hourly statistics."""
    data = DataFolder(spark, data_dir)
    view = BatchView(spark, new_folder_path(spark, "batch-view"))
    run_nightly(data.read("metric_messages"), data.specs(), view, run_time)
    return view.rows()


def batch_view_local_zone(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    zone: str = "Europe/Madrid",
) -> DataFrame:
    """Build the nightly rows in the operators' local time zone instead of UTC."""
    data = DataFolder(spark, data_dir)
    specs = data.specs()
    return summarise_day(
        data.read("metric_messages"), specs, get_last_closed_day(run_time, zone), zone
    ).select(*BATCH_COLUMNS)


def batch_view_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new view with every day still retained in the topic and return its rows."""
    data = DataFolder(spark, data_dir)
    view = BatchView(spark, new_folder_path(spark, "batch-view"))
    run_backfill(data.read("metric_messages"), data.specs(), view)
    return view.rows_by_day()


def batch_view_scheduled_runs(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = DEFAULT_SCHEDULE
) -> DataFrame:
    """Replay several nightly runs into one view, each reading only the messages that had arrived by its run time."""
    data = DataFolder(spark, data_dir)
    view = BatchView(spark, new_folder_path(spark, "batch-view"))
    for run_time in run_times:
        specs = Specs.load(filter_appended_until(data.read("spec_messages"), run_time))
        run_nightly(
            filter_appended_until(data.read("metric_messages"), run_time),
            specs,
            view,
            run_time,
        )
    return view.rows_by_day()
