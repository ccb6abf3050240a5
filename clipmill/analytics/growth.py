"""Video play growth and cohort retention over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    log,
    map_from_entries,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    struct,
    timestamp_add,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from clipmill.analytics.snapshots import (
    get_end_of_day_snapshots,
    compute_daily_gains,
    filter_dated_snapshots,
    filter_snapshots_with_plays,
    video_day_window,
)
from clipmill.functions.text import null_if_negative
from clipmill.functions.times import hours_between, week_start, weeks_between
from clipmill.operators.lookup import lookup_join
from clipmill.schemas import DIM_AUTHORS, DIM_VIDEOS, FACT_VIDEOS
from clipmill.sources.tables import read_table


def compute_play_and_like_gains(facts: DataFrame) -> DataFrame:
    """Compute each video's play and like gains between observed days, keeping negative values."""
    likes = null_if_negative(col("digg_count"))
    return compute_daily_gains(facts, "digg_count").select(
        "video_id",
        "snapshot_day",
        "play_count",
        "gap_days",
        "play_gain",
        (likes - lag(likes).over(video_day_window())).alias("like_gain"),
        "plays_per_day",
    )


def fill_daily_gaps(facts: DataFrame) -> DataFrame:
    """Return forward-filled and interpolated plays for each day in a video's observed range."""
    plays = col("play_count")
    days_stale = col("days_stale")
    days_to_next = datediff(
        lead("snapshot_day").over(video_day_window()), "snapshot_day"
    )
    daily_snapshots = get_end_of_day_snapshots(facts).withColumns(
        {
            "span": coalesce(days_to_next, lit(1)),
            "rise": zeroifnull(lead(plays).over(video_day_window()) - plays).cast(
                "double"
            ),
        }
    )
    return daily_snapshots.withColumn(
        "days_stale", explode(expr("sequence(0, span - 1)"))
    ).select(
        "video_id",
        date_add("snapshot_day", days_stale).alias("series_day"),
        (days_stale == 0).alias("observed"),
        "play_count",
        "days_stale",
        (plays + col("rise") * days_stale / col("span")).alias("interpolated_plays"),
    )


def find_fastest_growing_videos(
    facts: DataFrame, authors: DataFrame, per_day: int
) -> DataFrame:
    """Return each day's top ``per_day`` videos, ranked by plays gained per day.

    Spark applies the limit in every task before the shuffle, so no task receives a full day's rows.
    """
    rank_window = Window.partitionBy("snapshot_day").orderBy(
        desc("plays_per_day"), "video_id"
    )
    return (
        compute_daily_gains(facts, "author_id")
        .filter("plays_per_day > 0")
        .withColumn("trend_rank", row_number().over(rank_window))
        .filter(col("trend_rank") <= per_day)
        .join(authors, "author_id", "left")
        .select(
            "snapshot_day",
            "trend_rank",
            "video_id",
            "author_id",
            "author_name",
            "play_gain",
            "plays_per_day",
        )
    )


def compute_weekly_retention(facts: DataFrame) -> DataFrame:
    """Compute the share of each weekly video cohort that is observed again in each later week."""
    video_weeks = filter_dated_snapshots(facts).select(
        "video_id", week_start(col("created_at")).alias("week")
    )
    cohort_week = col("cohort_week")
    # The collected sets stay small: a video has at most 53 distinct weeks per year.
    cohort_counts = (
        video_weeks.groupBy("video_id")
        .agg(collect_set("week").alias("weeks"))
        .select(array_min("weeks").alias("cohort_week"), explode("weeks").alias("week"))
        .groupBy(
            cohort_week, weeks_between(cohort_week, col("week")).alias("weeks_since")
        )
        .count()
        .groupBy(cohort_week)
        .agg(
            map_from_entries(collect_list(struct("weeks_since", "count"))).alias("seen")
        )
        .withColumn("last_week", video_weeks.agg(F.max("week")).scalar())
    )
    week_offsets = sequence(lit(0), weeks_between(cohort_week, col("last_week")))
    return (
        cohort_counts.withColumn("weeks_since", explode(week_offsets))
        .select(
            cohort_week,
            "weeks_since",
            col("seen")[0].alias("cohort_size"),
            zeroifnull(try_element_at("seen", "weeks_since")).alias("seen_videos"),
        )
        .withColumn("retention", col("seen_videos") / col("cohort_size"))
    )


def interpolate_plays_at_ages(
    facts: DataFrame, videos: DataFrame, ages_in_hours: Sequence[int]
) -> DataFrame:
    """Interpolate plays at fixed ages between the nearest snapshots, without extrapolating."""
    post_times = videos.filter("create_time IS NOT NULL").select(
        "video_id", "create_time"
    )
    snapshots = lookup_join(
        filter_snapshots_with_plays(facts),
        {"video_id": post_times},
        "interaction_id",
        "inner",
    )
    snapshot_time = col("created_at")
    interaction_id = col("interaction_id")

    def find_nearest_snapshots(age_hours: int) -> Column:
        target_time = timestamp_add("HOUR", lit(age_hours), "create_time")
        # Break timestamp ties by the highest interaction_id on both sides of the target.
        before = F.max(
            when(
                snapshot_time <= target_time,
                struct(snapshot_time, interaction_id, "play_count"),
            )
        )
        after = F.min(
            when(
                snapshot_time >= target_time,
                struct(snapshot_time, bitwise_not(interaction_id), "play_count"),
            )
        )
        return struct(
            lit(age_hours).alias("age_hours"),
            F.max(target_time).alias("target"),
            before.alias("before"),
            after.alias("after"),
        )

    start = col("before.created_at")
    end = col("after.created_at")
    elapsed_fraction = try_divide(
        hours_between(start, col("target")), hours_between(start, end)
    )
    play_gain = col("after.play_count") - col("before.play_count")
    return (
        snapshots.groupBy("video_id")
        .agg(array(*map(find_nearest_snapshots, ages_in_hours)).alias("ages"))
        .select("video_id", inline("ages"))
        .filter("before IS NOT NULL AND after IS NOT NULL")
        .select(
            "video_id",
            "age_hours",
            start.alias("before_at"),
            end.alias("after_at"),
            (col("before.play_count") + play_gain * zeroifnull(elapsed_fraction)).alias(
                "plays"
            ),
        )
    )


def fit_power_laws(facts: DataFrame, videos: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log plays on log age for each video.

    A video needs at least three end-of-day snapshots whose play counts are not all equal.
    """
    age_hours = hours_between(col("create_time"), col("created_at"))
    points = (
        get_end_of_day_snapshots(facts)
        .join(videos.select("video_id", "create_time"), "video_id")
        .filter("created_at > create_time AND play_count > 0")
        .select(
            "video_id",
            "play_count",
            log(age_hours).alias("x"),
            log("play_count").alias("y"),
        )
    )
    slope = regr_slope("y", "x")
    intercept = regr_intercept("y", "x")
    return (
        points.groupBy("video_id")
        .agg(
            count("*").alias("points"),
            slope.alias("exponent"),
            regr_r2("y", "x").alias("r_squared"),
            exp(intercept + slope * F.max("x")).alias("fitted_last_plays"),
            (F.min("play_count") < F.max("play_count")).alias("varies"),
        )
        .filter("points >= 3 AND varies")
        .drop("varies")
    )


def video_daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each video's cumulative counters into gains between consecutive observed days."""
    return compute_play_and_like_gains(read_table(spark, data_dir, FACT_VIDEOS))


def video_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each video's irregular snapshots into a gap-free daily play series."""
    return fill_daily_gaps(read_table(spark, data_dir, FACT_VIDEOS))


def trending_videos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's ten fastest-growing videos, with their authors."""
    facts = read_table(spark, data_dir, FACT_VIDEOS)
    return find_fastest_growing_videos(
        facts, read_table(spark, data_dir, DIM_AUTHORS), per_day=10
    )


def video_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention of videos in crawls, grouped by the week they were first observed."""
    return compute_weekly_retention(read_table(spark, data_dir, FACT_VIDEOS))


def plays_at_fixed_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate plays one, three and seven days after posting to compare videos at the same age."""
    facts = read_table(spark, data_dir, FACT_VIDEOS)
    return interpolate_plays_at_ages(
        facts, read_table(spark, data_dir, DIM_VIDEOS), (24, 72, 168)
    )


def video_growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each video's plays as a function of its age."""
    facts = read_table(spark, data_dir, FACT_VIDEOS)
    return fit_power_laws(facts, read_table(spark, data_dir, DIM_VIDEOS))
