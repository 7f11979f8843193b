"""Format timestamps as labels, and parse user-entered labels, day names and clock times.

The conversions exposed to SQL users are defined once, as SQL expressions. The jobs apply the same
expressions to columns, which keeps SQL and DataFrame results consistent.
"""

import re
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import DAY, HOUR, MINUTE, as_utc, utc_date, weekday

# Weekday names, Monday first. The shift calendar uses the Spanish names.
SPANISH_WEEKDAYS = (
    "lunes",
    "martes",
    "miercoles",
    "jueves",
    "viernes",
    "sabado",
    "domingo",
)
ENGLISH_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE_AND_HOUR = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3])"
_HOUR_LABEL_PATTERN = _DATE_AND_HOUR + ":00"
_MINUTE_LABEL_PATTERN = _DATE_AND_HOUR + ":[0-5][0-9]"

_DATE = "CAST(date_from_unix_date(CAST(floor({seconds} / 86400) AS INT)) AS STRING)"
_HH = "lpad(CAST(pmod({seconds}, 86400) DIV 3600 AS STRING), 2, '0')"
_MM = "lpad(CAST(pmod({seconds}, 3600) DIV 60 AS STRING), 2, '0')"
_SS = "lpad(CAST(pmod({seconds}, 60) AS STRING), 2, '0')"
_HOUR_LABEL = f"concat({_DATE}, 'T', {_HH}, ':00')"
_CLOCK_HOUR = f"concat({_HH}, ':00:00')"
_CLOCK_TIME = f"concat({_HH}, ':', {_MM}, ':', {_SS})"
# Maps a Spanish day name to 0-6, ignoring case and accents; null if unrecognized.
DAY_NUMBER = (
    f"CAST(nullif(find_in_set(translate(lower(trim({{day}})), 'éá', 'ea'), '{','.join(SPANISH_WEEKDAYS)}'), 0)"
    " - 1 AS INT)"
)
# Extracts the hour (0-24) before the first colon of a clock time; null if missing or invalid.
HOUR_NUMBER = (
    "try_cast(regexp_extract(concat({clock}, ':'), '^(2[0-4]|[01]?[0-9]):', 1) AS INT)"
)

_SQL_FUNCTIONS = {
    "hour_label(seconds BIGINT) RETURNS STRING": _HOUR_LABEL,
    "clock_hour(seconds BIGINT) RETURNS STRING": _CLOCK_HOUR,
    "clock_time(seconds BIGINT) RETURNS STRING": _CLOCK_TIME,
    "hour_of_week(day STRING, clock STRING) RETURNS INT": f"{DAY_NUMBER} * 24 + {HOUR_NUMBER}",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``hour_label``, ``clock_hour``, ``clock_time`` and ``hour_of_week`` as temporary SQL functions.

    The first three take Unix seconds; the last takes a Spanish day name and a clock time. Spark inlines
    them into the calling query.
    """
    for signature, template in _SQL_FUNCTIONS.items():
        body = template.format(seconds="seconds", day="day", clock="clock")
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def hour_label(ts: str) -> Column:
    """Format the timestamp column ``ts`` as ``yyyy-MM-ddTHH:00``."""
    return F.expr(_HOUR_LABEL.format(seconds=f"unix_seconds({ts})"))


def clock_time(ts: str) -> Column:
    """Format the timestamp column ``ts`` as ``HH:mm:ss``."""
    return F.expr(_CLOCK_TIME.format(seconds=f"unix_seconds({ts})"))


def second_label(ts: str) -> Column:
    """Format the timestamp column ``ts`` as ``yyyy-MM-ddTHH:mm:ss``."""
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), clock_time(ts))


def weekday_name(ts: str, names: tuple[str, ...] = SPANISH_WEEKDAYS) -> Column:
    """Return the weekday name of ``ts``."""
    return F.get(F.lit(list(names)), weekday(ts))


def parse_hour_label(label: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:00`` into a timestamp; null for any other format or an invalid date."""
    return _parse_label(label, _HOUR_LABEL_PATTERN)


def parse_minute_label(label: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` into a timestamp; null for any other format or an invalid date."""
    return _parse_label(label, _MINUTE_LABEL_PATTERN)


def _parse_label(label: Column | str, pattern: str) -> Column:
    days = F.unix_date(F.substring(label, 1, 10).try_cast("date")).cast("bigint")
    hours = F.substring(label, 12, 2).try_cast("int")
    minutes = F.substring(label, 15, 2).try_cast("int")
    return F.when(
        F.rlike(label, F.lit(rf"\A{pattern}\z")),
        F.timestamp_seconds(days * DAY + hours * HOUR + minutes * MINUTE),
    )


def parse_minute(text: str) -> datetime:
    """Parse a string in the exact format ``yyyy-MM-ddTHH:mm`` as UTC, or raise ``ValueError``."""
    if not re.fullmatch(_MINUTE_LABEL_PATTERN, text):
        raise ValueError(f"{text!r} is not a minute written yyyy-MM-ddTHH:mm")
    return as_utc(datetime.fromisoformat(text))
