"""Building and parsing of landing file names: ``{device}_run_{ddMMyyyy}T{HHmmss}Z.json``.

The name is the only record of which device fetched a file, and when. Its date is day-first, so
files must be sorted by the parsed timestamp and never by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from clipmill.functions.times import format_time, leading_time

EXTENSION = ".json"
SUFFIX_FORMAT = "_run_%d%m%YT%H%M%SZ.json"
NAME_PATTERN = r"(?s)^(.+)_run_(\d\d)(\d\d)(\d{4})T(\d\d)(\d\d)(\d\d)Z\.json\z"


def base_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def run_file_name(device: Column, timestamp: Column) -> Column:
    return concat(device, format_time(timestamp, lit(SUFFIX_FORMAT)))


def named_time(name: Column) -> Column:
    """Parse the timestamp from a file name, or return null if the name or timestamp is invalid."""
    iso_timestamp = regexp_replace(name, NAME_PATTERN, "$4-$3-$2T$5:$6:$7")
    return when(name.rlike(NAME_PATTERN), leading_time(iso_timestamp))


def named_device(name: Column) -> Column:
    """Extract the device, which may itself contain ``_run_``, or null for an invalid file name."""
    return when(named_time(name).isNotNull(), regexp_extract(name, NAME_PATTERN, 1))
