"""Post timestamp parsing and UTC date and time helpers.

Days and hours are derived from epoch seconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    rlike,
    substr,
    timestamp_add,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Example: "Mon Dec 16 23:26:01 +0000 2024". The regex validates the layout; the format parses all but the weekday.
POST_TIME_REGEX = r"(?i)\A(?:mon|tue|wed|thu|fri|sat|sun) .{21} (?!0000)\d{4}\z"
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_post_time(text: Column | str) -> Column:
    """Parse a post time into a timestamp, or return null if the format or the date and time is invalid.

    The weekday must be a valid weekday name, but need not match the date.
    """
    after_weekday = substr(text, lit(5))
    return when(
        rlike(text, lit(POST_TIME_REGEX)),
        try_to_timestamp(after_weekday, lit(POST_TIME_FORMAT)),
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the epoch and ``timestamp``."""
    return floor_div(unix_seconds(timestamp), period_seconds)


def epoch_hour(timestamp: Column | str) -> Column:
    return epoch_period(timestamp, SECONDS_PER_HOUR)


def hour_start(hour_index: Column) -> Column:
    """Return the start timestamp of an hour index produced by :func:`epoch_hour`."""
    return timestamp_seconds(hour_index.cast("bigint") * SECONDS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(epoch_period(timestamp, SECONDS_PER_DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(epoch_hour(timestamp), lit(24)).cast("int")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(timestamp)) + 1


def start_of_week(date: Column) -> Column:
    return date_sub(date, weekday(date))


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
