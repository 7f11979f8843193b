"""Scheduled batch commands that build, backfill and repair stored tables."""

import logging
from argparse import ArgumentTypeError, Namespace
from datetime import date, datetime, timedelta, timezone
from zoneinfo import available_timezones

from pyspark.sql import SparkSession

from shiftmetrics.cli.arguments import (
    Command,
    add_metric_history,
    add_metrics,
    add_specs,
    argument,
    require_existing_path,
    load_specs,
    read_metric_history,
    get_metric_topic,
    path,
)
from shiftmetrics.functions.clock import window_days
from shiftmetrics.plans.batch import repair
from shiftmetrics.plans.batch.late import merge_late_samples
from shiftmetrics.plans.batch.nightly import (
    UTC,
    earliest_arrival,
    run_backfill,
    run_nightly,
)
from shiftmetrics.plans.batch.recovery import rebuild_days
from shiftmetrics.plans.batch.takeover import import_flat_view
from shiftmetrics.plans.ingest.archive import (
    archive_samples,
    quarantine_bad_lines,
    read_archive,
)
from shiftmetrics.plans.serving.upkeep import SpeedViewCopy, compact_speed_rows
from shiftmetrics.stores.views import BatchView, SpeedView

log = logging.getLogger(__name__)


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the last closed window day in the batch view."""
    run_time = args.run_time or datetime.now(timezone.utc)
    since = (
        None
        if args.max_ahead is None
        else earliest_arrival(run_time, args.zone, timedelta(hours=args.max_ahead))
    )
    messages_df = get_metric_topic(args).read(spark, since)
    specs = load_specs(spark, args)
    view = BatchView(spark, args.view)
    day = run_nightly(
        messages_df, specs, view, run_time, args.zone, strict=args.strict_lines
    )
    log.info("rebuilt window day %s in %s", day, args.view)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild every window day that has samples in the topic."""
    period = window_days(*args.days) if args.days else None
    run_backfill(
        read_metric_history(spark, args),
        load_specs(spark, args),
        BatchView(spark, args.view),
        period,
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of window days from the archive."""
    samples_df = read_archive(spark, require_existing_path(spark, args.archive))
    rebuild_days(
        samples_df,
        load_specs(spark, args),
        BatchView(spark, args.view),
        args.first_day,
        args.last_day,
    )


def merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving samples that missed their nightly run into the batch view."""
    view = BatchView(spark, require_existing_path(spark, args.view))
    log.info(
        "changed %d rows",
        merge_late_samples(
            read_metric_history(spark, args), load_specs(spark, args), view
        ).count(),
    )


def import_view(spark: SparkSession, args: Namespace) -> None:
    """Import an unpartitioned batch view, with numeric or string min and max, into the nightly job's layout."""
    legacy_df = spark.read.parquet(require_existing_path(spark, args.old_view))
    report = import_flat_view(legacy_df, BatchView(spark, args.view), args.set_aside)
    log.info(
        "imported %d rows, set aside %d; %d have min above max; %d belong to days already rebuilt",
        *report,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy a batch view, deduplicating the rows appended by reruns to one per key."""
    repair.compact(
        BatchView(spark, require_existing_path(spark, args.view)),
        args.output,
        args.set_aside,
    )


def relabel(spark: SparkSession, args: Namespace) -> None:
    """Copy a batch view, relabelling it with the current shifts and groups."""
    repair.relabel(
        BatchView(spark, require_existing_path(spark, args.view)),
        load_specs(spark, args),
        args.output,
    )


def compact_speed(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted, sorted copy of the speed view; also migrates an unpartitioned view."""
    speed_df = SpeedView(spark, require_existing_path(spark, args.speed_view)).read()
    compact_speed_rows(speed_df, args.output, drop_repeats=args.drop_repeats)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Copy the speed view without the samples that the batch view covers."""
    batch_df = BatchView(spark, require_existing_path(spark, args.view)).rows()
    view_copy = SpeedViewCopy(
        SpeedView(spark, require_existing_path(spark, args.speed_view)).read(),
        args.output,
    )
    log.info(
        "removed %d rows, kept %d in %s", *view_copy.expire(batch_df), view_copy.path
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive new samples and quarantine new invalid lines."""
    messages_df = read_metric_history(spark, args)
    archive_samples(messages_df, args.archive)
    quarantine_bad_lines(messages_df, args.quarantine)


def _validate_timezone(name: str) -> str:
    if name not in available_timezones():
        raise ArgumentTypeError(f"unknown time zone {name!r}")
    return name


_VIEW_ARG = path("--view", "the batch view")
_SPEED_VIEW_ARG = path("--speed-view", "the speed view")
_ARCHIVE_ARG = path("--archive", "the archive of samples")
_DATE_RANGE_ARGS = [
    argument(name, type=date.fromisoformat, help="yyyy-MM-dd, included")
    for name in ("first_day", "last_day")
]
_DAYS_FILTER_ARG = argument(
    "--days",
    nargs=2,
    type=date.fromisoformat,
    metavar=("FIRST", "LAST"),
    help="spare all others",
)
_OUTPUT_VIEW_ARG = path("--output", "where the new view goes; must not exist")
_DEDUPLICATE_ARG = argument(
    "--drop-repeats",
    action="store_true",
    help="merge equal rows that an older job replayed",
)
_NIGHTLY_ARGS = (
    argument(
        "--run-time",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="run as of this time (default: now)",
    ),
    argument(
        "--zone",
        type=_validate_timezone,
        default=UTC,
        help="the clock that hours, shifts and the run time follow",
    ),
    argument(
        "--max-ahead",
        type=float,
        metavar="HOURS",
        help="no clock runs further ahead, so skip older messages",
    ),
    argument(
        "--strict-lines",
        action="store_true",
        help="fail on a bad metric line instead of skipping it",
    ),
)

COMMANDS = (
    Command(nightly, [add_metrics, add_specs, _VIEW_ARG, *_NIGHTLY_ARGS]),
    Command(backfill, [add_metric_history, add_specs, _VIEW_ARG, _DAYS_FILTER_ARG]),
    Command(rebuild, [*_DATE_RANGE_ARGS, _ARCHIVE_ARG, add_specs, _VIEW_ARG]),
    Command(merge_late, [add_metric_history, add_specs, _VIEW_ARG]),
    Command(
        import_view,
        [
            path("--old-view", "the flat folder"),
            _VIEW_ARG,
            path("--set-aside", "where bad rows go"),
        ],
    ),
    Command(
        compact,
        [
            _VIEW_ARG,
            _OUTPUT_VIEW_ARG,
            path("--set-aside", "where rows without an hour label go"),
        ],
    ),
    Command(relabel, [_VIEW_ARG, add_specs, _OUTPUT_VIEW_ARG]),
    Command(compact_speed, [_SPEED_VIEW_ARG, _OUTPUT_VIEW_ARG, _DEDUPLICATE_ARG]),
    Command(
        expire, [_VIEW_ARG, _SPEED_VIEW_ARG, path("--output", "where to make the copy")]
    ),
    Command(
        archive,
        [add_metric_history, _ARCHIVE_ARG, path("--quarantine", "the bad lines")],
    ),
)
