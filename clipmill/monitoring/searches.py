"""Crawl yield metrics for each searched hashtag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    exists,
    lower,
    min_by,
    struct,
    when,
    zeroifnull,
)

from clipmill.schemas import CRAWL_ITEMS
from clipmill.sources.tables import read_table


def compute_search_yield(items: DataFrame) -> DataFrame:
    """Count new videos and results containing the searched tag, per tag and day."""
    tag = lower("search_hashtag.name")
    search_key = struct(
        tag.alias("search_tag"), col("fetched_at").cast("date").alias("fetch_day")
    )
    search_results = items.filter("id IS NOT NULL").select(
        search_key.alias("search"),
        "seq",
        "attempt_id",
        "id",
        "fetched_at",
        exists("hashtags.name", lambda name: lower(name) == tag).alias("on_tag"),
    )
    totals = search_results.groupBy("search").agg(
        count_distinct("attempt_id").alias("runs"),
        count_distinct("seq").alias("sightings"),
        count_distinct("id").alias("videos"),
        count_distinct(when(col("on_tag"), col("seq"))).alias("on_tag_sightings"),
    )
    first_seen_counts = (
        search_results.groupBy("id")
        .agg(min_by("search", struct("fetched_at", "seq")).alias("search"))
        .groupBy("search")
        .count()
    )
    new_videos = zeroifnull("count")
    return totals.join(first_seen_counts, "search", "left").select(
        "search.*",
        "runs",
        "sightings",
        "videos",
        new_videos.alias("new_videos"),
        (new_videos / col("sightings")).alias("new_share"),
        "on_tag_sightings",
    )


def crawl_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily yield of every searched hashtag."""
    return compute_search_yield(read_table(spark, data_dir, CRAWL_ITEMS))
