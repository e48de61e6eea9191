"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def coerce_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def year_category(text: Column) -> Column:
    """Return the year of a ``yyyy-MM-dd`` date as a categorical string, or ``0`` if the date is null or invalid."""
    return coalesce(year(coerce_date(text)), lit(0)).cast("string")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / DAY).cast("int"))


def window_start(instant: Column, window_seconds: int) -> Column:
    """Return the start of the tumbling UTC window that contains a timestamp."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / window_seconds) * window_seconds
    )
