"""Author similarity based on hashtag usage."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from clipmill.functions.hashtags import normalize_tags
from clipmill.operators.similarity import find_similar_sets
from clipmill.schemas import CRAWL_ITEMS
from clipmill.sources.tables import read_table


def find_lookalike_authors(
    items: DataFrame, threshold: Fraction, min_tags: int
) -> DataFrame:
    """Find all author pairs whose tag sets have a Jaccard similarity of at least ``threshold``."""
    author_tags = (
        items.filter("author_meta.id IS NOT NULL")
        .select(
            col("author_meta.id").alias("set_id"),
            explode(normalize_tags(col("hashtags.name"))).alias("token"),
        )
        .distinct()
    )
    pairs = find_similar_sets(author_tags, threshold, min_tags)
    return pairs.toDF("author_a", "author_b", "shared_tags", "similarity")


def similar_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report author pairs with at least five tags each and a Jaccard similarity of at least 0.4."""
    return find_lookalike_authors(
        read_table(spark, data_dir, CRAWL_ITEMS), Fraction(2, 5), min_tags=5
    )
