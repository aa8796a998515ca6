"""UTC date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` from the epoch to ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the UTC date of ``timestamp``."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def last_second_before(timestamp: Column | str) -> Column:
    """Return the latest whole epoch second strictly before ``timestamp``."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(timestamp) - 1))


def parse_log_timestamp(text: Column) -> Column:
    """Parse a log timestamp such as ``20241005200000``; return null if malformed or invalid."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))
    return F.when(text.rlike(r"\A(?!0000)\d{14}\z"), parsed)


def parse_start_time(text: Column) -> Column:
    """A time such as ``2024-10-05T20:00:00-0700``, or midnight of ``2024-10-05``; else null."""
    date_pattern = r"\A(?!0000)\d{4}-\d\d-\d\d"
    normalized = F.when(
        text.rlike(date_pattern + r"T\d\d:\d\d:\d\d[+-]\d{4}\z"), text
    ).when(text.rlike(date_pattern + r"\z"), F.concat(text, F.lit("T00:00:00+0000")))
    return F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
