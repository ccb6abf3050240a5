"""Parsing, formatting and arithmetic for timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_format``, ``to_timestamp`` and ``timestampdiff`` convert via the session time zone,
where a daylight-saving gap would shift a value, so these functions avoid them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_sub,
    datediff,
    dayofmonth,
    expr,
    get,
    hour,
    lit,
    lpad,
    minute,
    month,
    regexp_substr,
    replace,
    second,
    timestamp_add,
    weekday,
    when,
    year,
)

CRAWLER_ZONE = "Asia/Ho_Chi_Minh"
FALLBACK_FORMAT = "%Y-%m-%d %H:%M:%S"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The first second of year 1 and the last second of year 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# Maps each supported strftime directive to its field extractor and zero-padded width.
DIRECTIVES = {
    "%Y": (year, 4),
    "%m": (month, 2),
    "%d": (dayofmonth, 2),
    "%H": (hour, 2),
    "%M": (minute, 2),
    "%S": (second, 2),
}


def leading_time(text: Column) -> Column:
    """Parse a leading ``yyyy-M-dTH:m:s`` timestamp, or return null if it is missing or invalid."""
    pattern = r"^(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?"
    return regexp_substr(text, lit(pattern)).try_cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return when(
        seconds.between(*EPOCH_SECONDS_RANGE), timestamp_add("SECOND", seconds, epoch)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end).cast("double") / 3600


def utc_to_local(timestamp: Column, zone: str) -> Column:
    return convert_timezone(lit("UTC"), lit(zone), timestamp)


def local_to_utc(timestamp: Column, zone: str) -> Column:
    return convert_timezone(lit(zone), lit("UTC"), timestamp)


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in ``yyyyMMdd`` format."""
    return year(date).cast("bigint") * 10_000 + month(date) * 100 + dayofmonth(date)


def weekday_name(date: Column) -> Column:
    return get(lit(list(WEEKDAYS)), weekday(date))


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return date_sub(timestamp.cast("date"), weekday(timestamp))


def weeks_between(start_monday: Column, end_monday: Column) -> Column:
    return (datediff(end_monday, start_monday) / 7).cast("int")


def format_time(timestamp: Column, pattern: Column) -> Column:
    """Format a timestamp with a strftime pattern, which may vary per row.

    Falls back to ``FALLBACK_FORMAT`` if the pattern is null or uses ``%`` for anything other than
    ``DIRECTIVES``, so that an invalid setting cannot break a report.
    """
    is_supported = ~pattern.rlike(f"(?!{'|'.join(DIRECTIVES)})%")
    text = when(is_supported, pattern).otherwise(FALLBACK_FORMAT)
    for directive, (extract, width) in DIRECTIVES.items():
        text = replace(
            text, lit(directive), lpad(extract(timestamp).cast("string"), width, "0")
        )
    return text
