"""Follower growth, and video performance by follower count and paid promotion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from clipmill.analytics.snapshots import get_current_videos, get_latest_observations
from clipmill.functions.text import null_if_negative
from clipmill.functions.times import from_epoch_seconds, week_start, weeks_between
from clipmill.operators.lineage import materialize
from clipmill.operators.ordered import previous, scan
from clipmill.schemas import CRAWL_ITEMS
from clipmill.sources.tables import read_table


def get_follower_observations(items: DataFrame) -> DataFrame:
    """Return the observations that have an author ID and a non-negative follower count."""
    return items.select(
        col("author_meta.id").alias("author_id"),
        col("author_meta.fans").alias("followers"),
        "fetched_at",
        "seq",
    ).filter("author_id IS NOT NULL AND followers >= 0")


def compute_weekly_followers(items: DataFrame) -> DataFrame:
    """Return each author's last follower count per week and the change between observed weeks."""
    week = col("week_start")
    followers = col("followers")
    weekly_followers = get_latest_observations(
        get_follower_observations(items),
        col("author_id"),
        week_start(col("fetched_at")).alias("week_start"),
        followers=followers,
    )
    author_window = Window.partitionBy("author_id").orderBy(week)
    previous_followers = lag(followers).over(author_window)
    return weekly_followers.withColumns(
        {
            "gap_weeks": weeks_between(lag(week).over(author_window), week),
            "follower_gain": followers - previous_followers,
            "growth_rate": try_divide(
                followers - previous_followers, previous_followers
            ),
        }
    )


def get_followers_at_post_time(items: DataFrame) -> DataFrame:
    """Return each video with its author's latest follower count as of the posting time.

    The as-of join unions posts and follower observations into one timeline per author, with
    observations first on ties. This avoids joining each video to all of its author's observations.
    """
    posts = get_current_videos(
        items,
        author_id="author_meta.id",
        time=from_epoch_seconds(col("create_time")),
        play_count="play_count",
    )
    observations = (
        get_follower_observations(items)
        .groupBy("author_id", col("fetched_at").alias("time"))
        .agg(max_by("followers", "seq").alias("followers"))
    )
    timeline = materialize(posts.unionByName(observations, allowMissingColumns=True))
    observation = when(col("video_id").isNull(), struct("followers", "time"))
    plays_per_follower = try_divide(
        null_if_negative(col("play_count")), col("reading.followers")
    )
    return (
        scan(
            timeline, ["author_id"], ["time", "video_id"], reading=previous(observation)
        )
        .filter("video_id IS NOT NULL")
        .select(
            "video_id",
            "author_id",
            col("time").alias("posted_at"),
            "play_count",
            "reading.followers",
            col("reading.time").alias("read_at"),
            plays_per_follower.alias("plays_per_follower"),
        )
    )


def compare_paid_and_organic(items: DataFrame) -> DataFrame:
    """Compare paid (ad or sponsored) and organic video metrics for each author with paid videos."""
    videos = get_current_videos(
        items,
        author_id="author_meta.id",
        plays="play_count",
        likes="digg_count",
        paid=coalesce(col("is_ad") | col("is_sponsored"), lit(False)),
    ).filter("author_id IS NOT NULL AND plays > 0 AND likes >= 0")
    segments = {"paid": col("paid"), "organic": ~col("paid")}

    def segment_value(segment: str, column: str) -> Column:
        return when(segments[segment], col(column).cast("double"))

    return (
        videos.groupBy("author_id")
        .agg(
            *(
                count(segment_value(segment, "plays")).alias(f"{segment}_videos")
                for segment in segments
            ),
            *(
                avg(segment_value(segment, "plays")).alias(f"{segment}_mean_plays")
                for segment in segments
            ),
            *(
                (
                    F.sum(segment_value(segment, "likes"))
                    / F.sum(segment_value(segment, "plays"))
                ).alias(f"{segment}_like_rate")
                for segment in segments
            ),
        )
        .filter("paid_videos > 0")
    )


def follower_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly follower count and growth of each author."""
    return compute_weekly_followers(read_table(spark, data_dir, CRAWL_ITEMS))


def followers_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each video's plays relative to its author's follower count at posting time."""
    return get_followers_at_post_time(read_table(spark, data_dir, CRAWL_ITEMS))


def paid_vs_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each author's paid videos with their organic videos."""
    return compare_paid_and_organic(read_table(spark, data_dir, CRAWL_ITEMS))
