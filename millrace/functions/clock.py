"""Convert timestamps to epoch seconds and extract date parts.

Spark's built-in datetime functions depend on the session time zone. These use epoch seconds, so
results are the same on every machine and are unaffected by daylight-saving gaps.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    substring,
    timestamp_add,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

HOUR = 3600
DAY = 24 * HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


class TimeFormat(NamedTuple):
    """A Spark datetime pattern and the regex (``shape``) that input must match before parsing."""

    pattern: str
    shape: str


# Timestamp formats of the post and taxi trip datasets.
COMPACT = TimeFormat("yyyyMMddHHmmss", r"\A\d{14}\z")
TWELVE_HOUR = TimeFormat(
    "MM/dd/yyyy hh:mm:ss a", r"\A\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AaPp][Mm]\z"
)


def parse_epoch_seconds(text: Column, time_format: TimeFormat) -> Column:
    """Parse ``text`` to epoch seconds; null unless it matches the format exactly and is a valid timestamp."""
    return when(
        text.rlike(time_format.shape), parse_utc_seconds(text, time_format.pattern)
    )


def parse_utc_seconds(text: Column, pattern: str) -> Column:
    """Parse ``text`` to epoch seconds with a Spark datetime pattern, always assuming UTC; null if invalid."""
    return unix_seconds(try_to_timestamp(concat(text, lit("Z")), lit(pattern + "X")))


def truncate_compact_to_hour(text: Column) -> Column:
    """Truncate a ``COMPACT`` timestamp string to the hour. The result is valid if and only if ``text`` is."""
    return when(
        text.rlike(r"\A\d{10}[0-5]\d[0-5]\d\z"),
        concat(substring(text, 1, 10), lit("0000")),
    )


def ntz_to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to epoch seconds, rounding down."""
    since_epoch = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return floor(since_epoch.cast("decimal(24, 6)")).cast("bigint")


def floor_to_interval(seconds: Column, interval_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``interval_seconds``."""
    return floor(seconds / interval_seconds) * interval_seconds


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of the day (0-23)."""
    return (pmod(seconds, lit(DAY)) / HOUR).cast("int")


def calendar_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor(seconds / DAY).try_cast("int"))


def day_index(seconds: Column) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return weekday(calendar_date(seconds)) + 1


def clock_text(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return timestamp_add(
        "SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("string")
