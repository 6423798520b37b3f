"""Timezone-naive date and timestamp expressions, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    lit,
    to_date,
    trunc,
    try_divide,
    try_to_timestamp,
    unix_micros,
    when,
)

HOUR = 3_600
DAY = 86_400

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,%d})?)?\z"
)


def parse_time(
    text: Column, time_format: str | None = None, decimals: int = 3
) -> Column:
    """Parse a string as a timestamp, returning null for malformed input or invalid dates.

    The default format is ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``
    with up to ``decimals`` fractional digits. Pass a Spark datetime pattern as ``time_format``
    to override it.
    """
    if time_format is None:
        return when(
            text.rlike(_TIMESTAMP_PATTERN % decimals), text.try_cast("timestamp_ntz")
        )
    # Parse in UTC to preserve times that fall in a daylight saving gap in the session time zone.
    utc_timestamp = try_to_timestamp(
        concat(text, lit(" UTC")), lit(f"{time_format} VV")
    )
    since_epoch = unix_micros(utc_timestamp) * expr("INTERVAL '0.000001' SECOND")
    return time_literal("1970-01-01") + since_epoch


def time_literal(value: date | str) -> Column:
    """Convert a date, datetime or ISO string to a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def day_literal(value: date | str | None) -> Column:
    """Convert a date or ISO string to a date literal."""
    return lit(None if value is None else str(value)).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in signed seconds, as a decimal so that sums are order-independent."""
    return (end - start).cast("decimal(18,6)")


def seconds_to_units(seconds: Column, unit: int) -> Column:
    """Convert seconds to a fractional number of ``HOUR`` or ``DAY`` units."""
    return seconds.cast("double") / unit


def days_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in signed fractional days."""
    return seconds_to_units(seconds_between(start, end), DAY)


def mean_duration(seconds: Column | str, unit: int) -> Column:
    """Return the mean of a group's non-null durations in ``unit``, or null if there are none."""
    return try_divide(seconds_to_units(F.sum(seconds), unit), count(seconds))
