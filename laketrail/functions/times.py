"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone and shift timestamps
that fall in a daylight-saving gap. Timestamp subtraction and interval arithmetic do not.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, make_dt_interval, when

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
WEEK = timedelta(days=7)


def moment(text: str) -> Column:
    """Create a timestamp literal from a string such as ``2025-05-10`` or ``2025-05-10 08:00:00``."""
    return lit(text).cast("timestamp_ntz")


def day_start(timestamp: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(timestamp) + make_dt_interval(lit(0), hour(timestamp))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the timestamp's bucket index, using buckets of size ``width`` starting at year 1."""
    return floor(
        (timestamp - moment("0001-01-01")).cast("bigint") / width.total_seconds()
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return (seconds_between(start, end) * 1_000_000).cast("bigint")


def parse_time_text(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[ T]HH:mm:ss[.ffffff][Z]``, returning null for other formats or invalid timestamps."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?Z?\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    in_range = millis.between(-62_135_596_800_000, 253_402_300_799_999)
    return moment("1970-01-01") + lit(timedelta(milliseconds=1)) * when(
        in_range, millis
    )
