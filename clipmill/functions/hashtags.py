"""Hashtag extraction and normalisation for the scraper's tag list and for captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

WORD_CHARACTERS = r"[\p{L}\p{M}\p{Nd}_]"


def remove_empty_elements(values: Column) -> Column:
    """Remove nulls and empty strings from an array."""
    return F.filter(values, lambda value: value != "")


def hashtag_list(hashtags: Column) -> Column:
    """Join tag names with commas, preserving order, case and duplicates. A null list stays null."""
    return array_join(array_remove(hashtags["name"], ""), ",")


def normalize_tags(names: Column) -> Column:
    """Lower-case and deduplicate tag names.

    Empty names are dropped because the scraper lists each mention as an unnamed tag.
    """
    return array_distinct(
        transform(remove_empty_elements(names), lambda name: lower(name))
    )


def caption_tags(caption: Column) -> Column:
    """Extract all hashtags from a caption, preserving case and duplicates."""
    return regexp_extract_all(caption, lit(f"#({WORD_CHARACTERS}+)"), 1)


def extract_caption_terms(caption: Column) -> Column:
    """Tokenise a caption in any Unicode script into lower-case words and ``#tags``."""
    return regexp_extract_all(lower(caption), lit(f"#?{WORD_CHARACTERS}+"), 0)
