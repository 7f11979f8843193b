"""Date and time arithmetic in UTC.

Everything is computed from Unix epoch seconds, so results don't depend on the session time zone or on the
system time zone or locale. A *window day* runs from 02:00 to 02:00 and is identified by its start date.
The *week hour* runs from 0 (Monday 00:00) to 167 (Sunday 23:00).
"""

from datetime import date, datetime, time, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 24 * HOUR
HOURS_PER_WEEK = 168
WEEK = HOURS_PER_WEEK * HOUR
CUTOFF_HOUR = 2

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_EPOCH_HOUR_OF_WEEK = 72  # 1970-01-01 was a Thursday


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def epoch_seconds(dt: datetime) -> int:
    """Convert ``dt`` to whole seconds since the Unix epoch."""
    return (as_utc(dt) - _EPOCH) // timedelta(seconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal."""
    return F.timestamp_micros(F.lit((as_utc(dt) - _EPOCH) // timedelta(microseconds=1)))


class Period(NamedTuple):
    """The half-open time interval ``[start, end)``."""

    start: datetime
    end: datetime

    @classmethod
    def before(cls, end: datetime, *, hours: int) -> "Period":
        """Return the period of the given number of hours ending at ``end``."""
        return cls(as_utc(end) - timedelta(hours=hours), as_utc(end))

    def contains(self, ts: str) -> Column:
        """Return whether the timestamp column ``ts`` falls within the period."""
        return (F.col(ts) >= timestamp_literal(self.start)) & (
            F.col(ts) < timestamp_literal(self.end)
        )


def last_window_day(run_time: datetime) -> Period:
    """Return the window day ending at the latest 02:00 cutoff at or before ``run_time``."""
    shifted_time = as_utc(run_time) - timedelta(hours=CUTOFF_HOUR)
    return Period.before(
        shifted_time.replace(hour=CUTOFF_HOUR, minute=0, second=0, microsecond=0),
        hours=24,
    )


def window_days(first_day: date, last_day: date) -> Period:
    """Return the period covering the window days from ``first_day`` to ``last_day``, inclusive."""
    cutoff = time(CUTOFF_HOUR, tzinfo=timezone.utc)
    return Period(
        datetime.combine(first_day, cutoff),
        datetime.combine(last_day + timedelta(days=1), cutoff),
    )


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Truncate ``ts`` to whole seconds and add ``seconds``."""
    return F.timestamp_seconds(F.unix_seconds(ts) + seconds)


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the number of whole seconds from ``start_ts`` to ``end_ts``."""
    return F.unix_seconds(end_ts) - F.unix_seconds(start_ts)


def steps_since_epoch(ts: Column | str, step_seconds: int) -> Column:
    """Return the number of whole ``step_seconds`` intervals from the Unix epoch to ``ts``."""
    return F.floor(F.unix_seconds(ts) / step_seconds)


def floor_time(ts: Column | str, step_seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``step_seconds``."""
    return F.timestamp_seconds(steps_since_epoch(ts, step_seconds) * step_seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(steps_since_epoch(ts, DAY).cast("int"))


def window_day(ts: Column | str) -> Column:
    """Return the window day that contains ``ts``."""
    return utc_date(add_seconds(ts, -CUTOFF_HOUR * HOUR))


def window_day_end(ts: Column | str) -> Column:
    """Return the exclusive end of the window day that contains ``ts``."""
    return add_seconds(
        floor_time(add_seconds(ts, -CUTOFF_HOUR * HOUR), DAY), DAY + CUTOFF_HOUR * HOUR
    )


def week_hour(ts: Column | str) -> Column:
    """Return the week hour of ``ts``, from 0 to 167."""
    return F.pmod(
        steps_since_epoch(ts, HOUR) + _EPOCH_HOUR_OF_WEEK, HOURS_PER_WEEK
    ).cast("int")


def weekday(ts: Column | str) -> Column:
    """Return the weekday of ``ts``, from 0 (Monday) to 6."""
    return F.floor(week_hour(ts) / 24).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    """Return the hour of ``ts``, from 0 to 23."""
    return week_hour(ts) % 24
