"""Views of facts and crawl items shared by the reports.

Observations are deduplicated with an aggregation first. This leaves at most one row per video per
day, so a window partitioned by video stays small regardless of how often the video was crawled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lag, lit, max_by, struct

from clipmill.functions.hashtags import normalize_tags
from clipmill.operators.merge import deduplicate_by_key

SNAPSHOT_ORDER = ("created_at", "interaction_id")
OBSERVATION_ORDER = ("fetched_at", "seq")


def filter_dated_snapshots(facts: DataFrame) -> DataFrame:
    """Return the snapshots with a non-null video ID and timestamp."""
    return facts.filter("video_id IS NOT NULL AND created_at IS NOT NULL")


def filter_snapshots_with_plays(facts: DataFrame) -> DataFrame:
    """Return the dated snapshots with a known (non-negative) play count."""
    return filter_dated_snapshots(facts).filter("play_count >= 0")


def get_latest_snapshots(facts: DataFrame, *columns: str) -> DataFrame:
    """Return each video's latest known ``play_count``, with ``columns`` from the same snapshot."""
    snapshots = filter_snapshots_with_plays(facts).select(
        "video_id", *SNAPSHOT_ORDER, "play_count", *columns
    )
    return deduplicate_by_key(snapshots, ["video_id"], SNAPSHOT_ORDER)


def get_end_of_day_snapshots(facts: DataFrame, *columns: str) -> DataFrame:
    """Return the last known ``play_count`` per video and ``snapshot_day``, with ``columns``."""
    day = col("created_at").cast("date").alias("snapshot_day")
    snapshots = filter_snapshots_with_plays(facts).select(
        "video_id", day, *SNAPSHOT_ORDER, "play_count", *columns
    )
    return deduplicate_by_key(snapshots, ["video_id", "snapshot_day"], SNAPSHOT_ORDER)


def video_day_window() -> WindowSpec:
    """Return a window partitioned by video and ordered by snapshot day."""
    return Window.partitionBy("video_id").orderBy("snapshot_day")


def compute_daily_gains(facts: DataFrame, *columns: str) -> DataFrame:
    """Return each end-of-day snapshot with its gain since the previous one (null for the first)."""
    return (
        get_end_of_day_snapshots(facts, *columns)
        .withColumns(
            {
                "gap_days": datediff(
                    "snapshot_day", lag("snapshot_day").over(video_day_window())
                ),
                "play_gain": col("play_count")
                - lag("play_count").over(video_day_window()),
            }
        )
        .withColumn("plays_per_day", col("play_gain") / col("gap_days"))
    )


def get_latest_observations(
    items: DataFrame, *keys: Column, **columns: Column | str
) -> DataFrame:
    """Return the named ``columns`` from the latest crawl item for each group of ``keys``."""
    record = struct(
        *(_to_column(column).alias(name) for name, column in columns.items())
    )
    latest = items.groupBy(*keys).agg(
        max_by(record, struct(*OBSERVATION_ORDER)).alias("latest")
    )
    return latest.select("*", "latest.*").drop("latest")


def get_current_videos(items: DataFrame, **columns: Column | str) -> DataFrame:
    """Return the named ``columns`` from the latest observation of each ``video_id``."""
    return get_latest_observations(
        items.filter("id IS NOT NULL"), col("id").alias("video_id"), **columns
    )


def get_current_authors(items: DataFrame, **columns: Column | str) -> DataFrame:
    """Return the named ``columns`` from the latest observation of each ``author_id``."""
    author_id = col("author_meta.id")
    return get_latest_observations(
        items.filter(author_id.isNotNull()), author_id.alias("author_id"), **columns
    )


def get_tagged_videos(items: DataFrame, **columns: Column | str) -> DataFrame:
    """Return the rows of ``get_current_videos`` with their distinct lowercase ``tags``."""
    videos = get_current_videos(items, tags="hashtags.name", **columns)
    return videos.withColumn("tags", normalize_tags(col("tags")))


def sum_non_negative(column: str) -> Column:
    """Sum a column, treating null and negative values as 0."""
    return F.sum(greatest(column, lit(0)))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
