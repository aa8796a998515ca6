"""City and date expressions for events, with defaults for missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.times import utc_day

# Placeholders used in reports for events with no city or no start time.
UNKNOWN_CITY = "Unknown"
DEFAULT_DATE = "2000-01-01"


def city_or_default(city: Column | str, default: str = UNKNOWN_CITY) -> Column:
    return F.coalesce(city, F.lit(default))


def date_or_default(start_time: Column | str, default: str = DEFAULT_DATE) -> Column:
    """Return the UTC date of ``start_time`` as ``yyyy-MM-dd``, or ``default`` if it is null."""
    return F.coalesce(utc_day(start_time).cast("string"), F.lit(default))


def city_key(city: Column | str) -> Column:
    """Normalize a city name for use as a join key between logs and events."""
    return F.lower(F.trim(city))
