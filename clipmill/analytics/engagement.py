"""Current video engagement, plays by posting time, and like-rate outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    log,
    max_by,
    struct,
    try_divide,
    weekday,
    when,
)

from clipmill.analytics.snapshots import (
    SNAPSHOT_ORDER,
    filter_dated_snapshots,
    get_latest_snapshots,
)
from clipmill.functions.text import null_if_negative
from clipmill.functions.times import CRAWLER_ZONE, utc_to_local
from clipmill.operators.lineage import materialize
from clipmill.operators.lookup import lookup_join
from clipmill.operators.ordered import exact_median
from clipmill.schemas import COUNTERS, DIM_AUTHORS, DIM_VIDEOS, FACT_VIDEOS
from clipmill.sources.tables import read_table

# Scale factor and outlier threshold for the Iglewicz-Hoaglin modified z-score.
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_PLAYS_FOR_RATE = 100


def compute_current_engagement(facts: DataFrame) -> DataFrame:
    """Return each video's latest counters and, if all of them are known, its reactions per play."""
    latest_snapshot = max_by(struct("author_id", *COUNTERS), struct(*SNAPSHOT_ORDER))
    reactions = sum(
        null_if_negative(col(c)).cast("double") for c in COUNTERS if c != "play_count"
    )
    return (
        filter_dated_snapshots(facts)
        .groupBy("video_id")
        .agg(
            count("*").alias("snapshots"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            latest_snapshot.alias("latest"),
        )
        .select("*", "latest.*")
        .select(
            "video_id", "author_id", "snapshots", "first_seen", "last_seen", *COUNTERS
        )
        .withColumn(
            "engagement_rate",
            try_divide(reactions, null_if_negative(col("play_count"))),
        )
    )


def aggregate_plays_by_posting_time(
    facts: DataFrame, videos: DataFrame, time_zone: str
) -> DataFrame:
    """Compute mean and median plays by local posting weekday, hour and video length band."""
    local_post_time = utc_to_local(col("create_time"), time_zone)
    duration = col("duration")
    length_band = (
        when(duration > 60, "long")
        .when(duration > 15, "medium")
        .when(duration > 0, "short")
    )
    group_columns = {
        "post_weekday": weekday(local_post_time) + 1,
        "post_hour": hour(local_post_time),
        "length_band": length_band.otherwise("unknown"),
    }
    plays = materialize(
        get_latest_snapshots(facts)
        .join(videos.filter("create_time IS NOT NULL"), "video_id")
        .withColumns(group_columns)
        .select(*group_columns, "video_id", "play_count")
    )
    means = plays.groupBy(*group_columns).agg(
        count("*").alias("videos"), avg("play_count").alias("mean_plays")
    )
    medians = exact_median(
        plays, list(group_columns), "play_count", "video_id", "median_plays"
    )
    return means.join(medians, list(group_columns))


def find_like_rate_outliers(facts: DataFrame, authors: DataFrame) -> DataFrame:
    """Find videos whose log like rate is far from the median for their author's category.

    Distance is measured in median absolute deviations (MAD), which are robust to outliers.
    """
    eligible_videos = get_latest_snapshots(facts, "author_id", "digg_count").filter(
        (col("play_count") >= MIN_PLAYS_FOR_RATE) & (col("digg_count") > 0)
    )
    categories = authors.select("author_id", "author_category")
    like_rate = col("digg_count") / col("play_count")
    # Wrap the category in a struct to make the joins on it null-safe.
    videos = materialize(
        lookup_join(
            eligible_videos,
            {"author_id": categories},
            spread_by="video_id",
            hot_in=facts,
        ).select(
            "video_id",
            struct("author_category").alias("peers"),
            like_rate.alias("like_rate"),
            log(like_rate).alias("x"),
        )
    )

    def with_median(df: DataFrame, value_column: str, output_column: str) -> DataFrame:
        medians = materialize(
            exact_median(df, ["peers"], value_column, "video_id", output_column)
        )
        return lookup_join(df, {"peers": medians}, spread_by="video_id")

    deviation = col("x") - col("centre")
    video_deviations = with_median(videos, "x", "centre").withColumn(
        "distance", F.abs(deviation)
    )
    modified_z_score = try_divide(MAD_SCALE * deviation, col("spread"))
    return (
        with_median(video_deviations, "distance", "spread")
        .select(
            "video_id",
            "peers.author_category",
            "like_rate",
            modified_z_score.alias("score"),
        )
        .filter(F.abs("score") > OUTLIER_THRESHOLD)
    )


def video_latest_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current counters and engagement rate of each video."""
    return compute_current_engagement(read_table(spark, data_dir, FACT_VIDEOS))


def posting_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean and median plays by local posting weekday, hour and video length."""
    facts = read_table(spark, data_dir, FACT_VIDEOS)
    return aggregate_plays_by_posting_time(
        facts, read_table(spark, data_dir, DIM_VIDEOS), CRAWLER_ZONE
    )


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag videos with an abnormal like rate, which may indicate purchased plays or likes."""
    facts = read_table(spark, data_dir, FACT_VIDEOS)
    return find_like_rate_outliers(facts, read_table(spark, data_dir, DIM_AUTHORS))
