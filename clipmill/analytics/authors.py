"""Rankings and play growth for authors and their categories, computed from the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from clipmill.analytics.snapshots import compute_daily_gains, get_latest_snapshots
from clipmill.operators.lineage import materialize
from clipmill.operators.lookup import lookup_join
from clipmill.operators.ordered import group_sum, scan, sum_before
from clipmill.schemas import DIM_AUTHORS, DIM_DATE, FACT_VIDEOS
from clipmill.sources.tables import read_table

DAYS_PER_WEEK = 7


def rank_authors_in_category(facts: DataFrame, authors: DataFrame) -> DataFrame:
    """Return each author's current plays, top video, and rank and share within their category."""
    top_video_order = struct(-col("play_count"), "video_id")
    author_totals = materialize(
        get_latest_snapshots(facts, "author_id")
        .filter("author_id IS NOT NULL")
        .groupBy("author_id")
        .agg(
            count("*").alias("videos"),
            F.sum("play_count").alias("plays"),
            min_by("video_id", top_video_order).alias("top_video_id"),
        )
        .join(
            authors.select("author_id", "author_name", "author_category"),
            "author_id",
            "left",
        )
    )
    # Authors with equal plays share a rank, so only distinct (category, plays) pairs are ranked.
    rank_key = struct("author_category", "plays").alias("standing")
    author_counts = author_totals.groupBy("author_category", "plays").count()
    ranks = scan(
        author_counts.withColumn("most_plays_first", -col("plays")),
        ["author_category"],
        ["most_plays_first"],
        authors_ahead=sum_before(col("count")),
        category_plays=group_sum(col("plays") * col("count")),
    ).select(rank_key, "authors_ahead", "category_plays")
    ranked_authors = lookup_join(
        author_totals.select("*", rank_key), {"standing": ranks}, spread_by="author_id"
    )
    return ranked_authors.select(
        "author_id",
        "author_name",
        "author_category",
        "videos",
        "plays",
        "top_video_id",
        (col("authors_ahead") + 1).alias("category_rank"),
        try_divide("plays", "category_plays").alias("category_share"),
    )


def compute_rolling_gains(facts: DataFrame) -> DataFrame:
    """Compute rolling 7-day gains, video counts and prior-week gains per author and observed day.

    The rolling distinct count is a running sum, which avoids collecting sets: each daily snapshot
    emits +1, then -1 a week later or at the video's next daily snapshot, whichever comes first.
    """
    day = col("snapshot_day")
    next_snapshot_day = lead(day).over(
        Window.partitionBy("video_id", "author_id").orderBy(day)
    )

    def build_event(event_day: Column, gain: Column, count_delta: int) -> Column:
        return struct(
            event_day.alias("snapshot_day"),
            gain.alias("gain"),
            lit(count_delta).alias("change"),
        )

    entry_event = build_event(day, zeroifnull("play_gain"), 1)
    exit_event = build_event(
        least(date_add(day, DAYS_PER_WEEK), next_snapshot_day), lit(0), -1
    )
    daily_totals = (
        compute_daily_gains(facts, "author_id")
        .filter("author_id IS NOT NULL")
        .select("author_id", array(entry_event, exit_event).alias("events"))
        .select("author_id", inline("events"))
        .groupBy("author_id", day)
        .agg(
            F.sum("gain").alias("day_gain"),
            F.sum("change").alias("video_change"),
            (F.max("change") > 0).alias("has_close"),
        )
    )
    author_window = Window.partitionBy("author_id").orderBy(unix_date(day))
    current_week_window = author_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    previous_week_window = author_window.rangeBetween(
        1 - 2 * DAYS_PER_WEEK, -DAYS_PER_WEEK
    )
    return (
        daily_totals.withColumns(
            {
                "gain_7d": F.sum("day_gain").over(current_week_window),
                "videos_7d": F.sum("video_change").over(author_window),
                "previous_gain_7d": zeroifnull(
                    F.sum("day_gain").over(previous_week_window)
                ),
            }
        )
        .filter("has_close")
        .drop("video_change", "has_close")
    )


def build_gains_cube(
    facts: DataFrame, authors: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate play gains by author category and weekday, with all subtotals."""
    dimensions = {
        "author_id": authors.select("author_id", "author_category"),
        "date_key": dates.select("date_key", "day_name"),
    }
    daily_gains = lookup_join(
        compute_daily_gains(facts, *dimensions),
        dimensions,
        "interaction_id",
        hot_in=facts,
    )
    grain = lit(["both", "category", "weekday", "total"])[grouping_id()]
    return (
        daily_gains.cube("author_category", "day_name")
        .agg(
            grain.alias("grain"),
            count("*").alias("closes"),
            count_distinct("video_id").alias("videos"),
            count_distinct("author_id").alias("authors"),
            zeroifnull(F.sum("play_gain")).alias("play_gain"),
        )
        .select(
            "grain",
            "author_category",
            "day_name",
            "closes",
            "videos",
            "authors",
            "play_gain",
        )
    )


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors within their category by current plays."""
    facts = read_table(spark, data_dir, FACT_VIDEOS)
    return rank_authors_in_category(facts, read_table(spark, data_dir, DIM_AUTHORS))


def author_rolling_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each author's play gains over rolling 7-day windows."""
    return compute_rolling_gains(read_table(spark, data_dir, FACT_VIDEOS))


def category_weekday_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report play gains, videos and authors by author category and weekday, with all subtotals."""
    tables = (FACT_VIDEOS, DIM_AUTHORS, DIM_DATE)
    return build_gains_cube(*(read_table(spark, data_dir, spec) for spec in tables))
