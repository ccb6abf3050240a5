"""String helpers for parsing numbers and IDs and for pattern matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat,
    lit,
    nullif,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    substring_index,
    when,
)


def leading_number(text: Column) -> Column:
    """Parse the leading digits as a bigint: 12 for ``12.7K``, null for ``-1`` or on overflow."""
    return regexp_substr(text, lit("^[0-9]+")).try_cast("bigint")


def numeric_id(text: Column) -> Column:
    """Cast an ID to bigint, or return null if it is not all digits or overflows."""
    return when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_if_negative(counter: Column) -> Column:
    """Replace a negative counter, the scraper's sentinel for "unknown", with null."""
    return when(counter >= 0, counter)


def strip_query_string(url: Column) -> Column:
    """Remove a URL's query string. In avatar URLs it holds a signature that changes every crawl."""
    return substring_index(url, "?", 1)


def build_comparison_key(text: Column) -> Column:
    """Build a comparison key that is case- and accent-insensitive but whitespace-sensitive.

    The collation alone treats a non-breaking space as a regular space, so whitespace is also
    compared separately for an exact match.
    """
    return struct(
        collate(text, "UNICODE_CI_AI").alias("letters"),
        regexp_replace(text, r"\P{IsWhite_Space}", "").alias("spaces"),
    )


def matches_glob(name: Column, pattern: Column) -> Column:
    """Check whether a name fully matches a glob, where ``*`` is any text and ``?`` a character."""
    escaped = regexp_replace(pattern, r"[\\.\[\]{}()+^$|]", r"\\$0")
    regex = replace(replace(escaped, lit("?"), lit(".")), lit("*"), lit(".*"))
    return regexp_like(name, concat(lit("(?s)^"), regex, lit(r"\z")))
