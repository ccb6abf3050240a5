"""Hashtag reach, trends and co-occurrence."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lag,
    lit,
    lower,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clipmill.analytics.snapshots import sum_non_negative, get_tagged_videos
from clipmill.functions.hashtags import caption_tags, normalize_tags
from clipmill.functions.text import null_if_negative
from clipmill.functions.times import week_start
from clipmill.operators.lineage import materialize, materialize_and_measure
from clipmill.operators.lookup import lookup_join
from clipmill.operators.ordered import exact_median
from clipmill.schemas import CRAWL_ITEMS
from clipmill.session import parallelism
from clipmill.sources.tables import read_table

TAGS_PER_TILE = 64


def aggregate_tag_performance(items: DataFrame) -> DataFrame:
    """Aggregate videos, authors, plays and likes per tag, with its median plays and top video."""
    videos = get_tagged_videos(
        items,
        author_id="author_meta.id",
        play_count=null_if_negative(col("play_count")),
        digg_count="digg_count",
    )
    video_tags = materialize(videos).withColumn("tag", explode("tags"))
    plays = col("play_count")
    top_video_order = when(plays.isNotNull(), struct(-plays, "video_id"))
    return (
        video_tags.groupBy("tag")
        .agg(
            count("*").alias("videos"),
            count_distinct("author_id").alias("authors"),
            sum_non_negative("play_count").alias("plays"),
            sum_non_negative("digg_count").alias("likes"),
            min_by("video_id", top_video_order).alias("top_video_id"),
        )
        .join(
            exact_median(video_tags, ["tag"], "play_count", "video_id", "median_plays"),
            "tag",
            "left",
        )
        .select(
            "tag", "videos", "authors", "plays", "likes", "median_plays", "top_video_id"
        )
    )


def find_cooccurring_tags(items: DataFrame, min_videos: int = 2) -> DataFrame:
    """Find tag pairs that co-occur in at least ``min_videos`` videos, with their lift.

    Pairs are generated within each video's tag list, avoiding a self-join on tag. Tags below the
    threshold are pruned first, and identical tag lists are expanded once, weighted by their count.
    """
    videos, total_videos = materialize_and_measure(get_tagged_videos(items), count("*"))
    video_tags = videos.select("video_id", explode("tags").alias("tag"))
    tag_counts = video_tags.groupBy("tag").agg(count("*").alias("videos"))
    tag_lists = (
        lookup_join(
            video_tags,
            {"tag": tag_counts.filter(col("videos") >= min_videos)},
            "video_id",
            "inner",
        )
        .groupBy("video_id")
        .agg(sort_array(collect_list(struct("tag", "videos"))).alias("tags"))
        .groupBy("tags")
        .count()
    )
    pair_count = col("videos_both")
    return (
        _generate_ordered_pairs(tag_lists)
        .groupBy(
            col("a.tag").alias("tag_a"),
            col("b.tag").alias("tag_b"),
            col("a.videos").alias("videos_a"),
            col("b.videos").alias("videos_b"),
        )
        .agg(F.sum("count").alias("videos_both"))
        .filter(pair_count >= min_videos)
        .select("tag_a", "tag_b", pair_count, "videos_a", "videos_b")
        .withColumn(
            "lift", pair_count / col("videos_a") * total_videos / col("videos_b")
        )
    )


def _generate_ordered_pairs(tag_lists: DataFrame) -> DataFrame:
    """Generate all pairs from each sorted tag list in which ``a`` precedes ``b``.

    Long lists are split into tiles and repartitioned to distribute the work across tasks.
    """
    tile_starts = sequence(lit(1), size("tags"), lit(TAGS_PER_TILE))
    tiles = (
        tag_lists.withColumn("start", explode(tile_starts))
        .select("count", F.slice("tags", "start", size("tags")).alias("rest"))
        .repartition("rest")
    )
    return tiles.select(
        "*", posexplode(F.slice("rest", 1, TAGS_PER_TILE)).alias("index", "a")
    ).select(
        "count", "a", explode(expr("slice(rest, index + 2, size(rest))")).alias("b")
    )


def compute_weekly_tag_trends(items: DataFrame) -> DataFrame:
    """Compute each tag's weekly share of crawled videos and its week-over-week growth."""
    observations = items.filter("id IS NOT NULL").withColumn(
        "week_start", week_start(col("fetched_at"))
    )
    weekly_totals = observations.groupBy("week_start").agg(
        count_distinct("id").alias("all_videos")
    )
    tag_window = Window.partitionBy("tag").orderBy("week_start")
    gap_days = datediff("week_start", lag("week_start").over(tag_window))
    previous_videos = when(gap_days == 7, lag("videos").over(tag_window)).otherwise(0)
    return (
        observations.select("id", "week_start", col("hashtags.name").alias("names"))
        .distinct()
        .withColumn("tag", explode(normalize_tags(col("names"))))
        .groupBy("tag", "week_start")
        .agg(count_distinct("id").alias("videos"))
        # Safe to broadcast: this table has only one row per week.
        .join(broadcast(weekly_totals), "week_start")
        .select(
            "tag",
            "week_start",
            "videos",
            (col("videos") / col("all_videos")).alias("video_share"),
            previous_videos.alias("previous_videos"),
            try_divide(col("videos") - previous_videos, previous_videos).alias(
                "growth"
            ),
            gap_days.isNull().alias("is_first_week"),
        )
    )


def find_unlisted_caption_tags(items: DataFrame) -> DataFrame:
    """Find tags that appear in a video's caption but are missing from its scraped hashtag list."""
    return (
        get_tagged_videos(items, caption="text_content")
        .select(
            "video_id", "tags", explode(caption_tags(col("caption"))).alias("written")
        )
        .withColumn("tag", lower("written"))
        .filter("tags IS NULL OR NOT array_contains(tags, tag)")
        .groupBy("video_id", "tag")
        .agg(
            count("*").alias("occurrences"),
            F.max(zeroifnull(array_size("tags"))).cast("bigint").alias("listed_tags"),
        )
    )


def find_frequent_tag_sets(
    items: DataFrame, min_videos: int, min_support: Fraction
) -> DataFrame:
    """Find sets of two or more tags that meet both thresholds, using parallel FP-growth."""
    tags = coalesce("tags", array()).alias("tags")
    transactions, total_videos = materialize_and_measure(
        get_tagged_videos(items).select(tags), count("*")
    )
    min_count = max(min_videos, math.ceil(total_videos * min_support))
    # minSupport is a fraction. Subtract 0.5 from the count so rounding cannot shift the threshold.
    fp_growth = FPGrowth(
        itemsCol="tags",
        minSupport=(min_count - 0.5) / max(total_videos, min_count),
        numPartitions=parallelism(items.sparkSession),
    )
    return (
        fp_growth.fit(transactions.filter(lit(total_videos >= min_count)))
        .freqItemsets.filter(size("items") > 1)
        .select(
            sort_array("items").alias("tags"),
            size("items").alias("set_size"),
            col("freq").alias("videos"),
            (col("freq") / total_videos).alias("support"),
        )
    )


def hashtag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reach and engagement of each hashtag, counting each video once."""
    return aggregate_tag_performance(read_table(spark, data_dir, CRAWL_ITEMS))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurring hashtag pairs and their lift."""
    return find_cooccurring_tags(read_table(spark, data_dir, CRAWL_ITEMS))


def hashtag_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hashtag's weekly share of crawled videos."""
    return compute_weekly_tag_trends(read_table(spark, data_dir, CRAWL_ITEMS))


def caption_tag_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report caption hashtags that are missing from the scraped hashtag list."""
    return find_unlisted_caption_tags(read_table(spark, data_dir, CRAWL_ITEMS))


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hashtag sets that appear in at least five videos and at least 0.5% of all videos."""
    return find_frequent_tag_sets(
        read_table(spark, data_dir, CRAWL_ITEMS), 5, Fraction(1, 200)
    )
