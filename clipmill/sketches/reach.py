"""Approximate distinct counts of videos and authors using HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from clipmill.functions.hashtags import normalize_tags
from clipmill.schemas import CRAWL_ITEMS, DATE, FACT_VIDEOS, LONG, TableSpec
from clipmill.sources.tables import Warehouse, read_table

# 2 ** 14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14

DAILY_REACH = TableSpec(
    "daily_reach",
    dict(snapshot_day=DATE, snapshots=LONG, videos="binary", authors="binary"),
    key=("snapshot_day",),
)


def distinct_sketch(column: Column) -> Column:
    """Build an HLL sketch of the non-null values, hashed first so empty strings are counted."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), REGISTER_BITS)


def estimate_tag_reach(items_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct videos and authors per tag across all sightings."""
    # Most sightings repeat the previous one, so deduplicate them before exploding the tags.
    deduplicated_df = items_df.groupBy(
        "id",
        col("author_meta.id").alias("author_id"),
        col("hashtags.name").alias("names"),
    ).agg(F.max("fetched_at").alias("last_seen"))
    return (
        deduplicated_df.withColumn("tag", explode(normalize_tags(col("names"))))
        .groupBy("tag")
        .agg(
            hll_sketch_estimate(distinct_sketch(col("id"))).alias("approx_videos"),
            hll_sketch_estimate(distinct_sketch(col("author_id"))).alias(
                "approx_authors"
            ),
            F.max("last_seen").alias("last_seen"),
        )
    )


def build_daily_sketches(facts_df: DataFrame) -> DataFrame:
    """Build one row of bounded-size sketches per day, mergeable to estimate any period's reach."""
    return (
        facts_df.filter("created_at IS NOT NULL")
        .groupBy(col("created_at").cast("date").alias("snapshot_day"))
        .agg(
            count("*").alias("snapshots"),
            distinct_sketch(col("video_id")).alias("videos"),
            distinct_sketch(col("author_id")).alias("authors"),
        )
    )


def estimate_trailing_reach(sketches_df: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimate reach over trailing windows of ``spans`` days ending on each day in the input."""
    return (
        sketches_df.withColumn("span_days", explode(lit(list(spans))))
        .withColumn("days_later", explode(expr("sequence(0, span_days - 1)")))
        .groupBy(
            date_add("snapshot_day", "days_later").alias("snapshot_day"), "span_days"
        )
        .agg(
            F.sum("snapshots").alias("snapshots"),
            hll_sketch_estimate(hll_union_agg("videos")).alias("approx_videos"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
            (F.min("days_later") == 0).alias("day_occurs"),
        )
        .filter("day_occurs")
        .drop("day_occurs")
    )


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video and author counts for every hashtag, with bounded memory per tag."""
    return estimate_tag_reach(read_table(spark, data_dir, CRAWL_ITEMS))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate rolling 1-, 7- and 28-day reach from them alone."""
    sketch_table = Warehouse.scratch(spark)[DAILY_REACH]
    sketch_table.replace(build_daily_sketches(read_table(spark, data_dir, FACT_VIDEOS)))
    return estimate_trailing_reach(sketch_table.read(), spans=(1, 7, 28))
