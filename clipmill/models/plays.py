"""Ridge regressions on log play counts: expected plays and a next-snapshot forecast."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log1p,
    try_subtract,
    when,
)

from clipmill.analytics.snapshots import (
    get_current_videos,
    get_end_of_day_snapshots,
    video_day_window,
)
from clipmill.functions.text import null_if_negative
from clipmill.functions.times import from_epoch_seconds, hours_between
from clipmill.models.evaluation import report_metrics, root_mean_square
from clipmill.models.features import build_feature_vector, save_and_reload_model
from clipmill.operators.lineage import materialize, materialize_and_measure
from clipmill.schemas import CRAWL_ITEMS, DIM_VIDEOS, FACT_VIDEOS
from clipmill.sources.tables import Warehouse, read_table

TEST_PERIOD_SECONDS = 14 * 24 * 60 * 60
RIDGE_REG_PARAM = 0.001
# Upper bound on predicted log plays: a 64-bit counter cannot exceed exp(44).
MAX_LOG_PLAYS = 44.0


def expected_plays(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Return each video's actual log plays and a prediction from its author, content and age.

    The video's own engagement counts are excluded from the features. Videos posted in the last
    two weeks of the data form the test set.
    """
    current_videos = get_current_videos(
        items,
        plays="play_count",
        posted="create_time",
        fetched_at="fetched_at",
        followers="author_meta.fans",
        posts="author_meta.video",
        duration="video_meta.duration",
        tags=array_size("hashtags.name"),
        verified="author_meta.verified",
        own_sound="music_meta.music_original",
        paid=col("is_ad") | col("is_sponsored"),
    )
    videos, max_posted = materialize_and_measure(
        current_videos.filter("posted IS NOT NULL AND plays >= 0"), F.max("posted")
    )
    log_age = _clamped_log1p(
        hours_between(from_epoch_seconds(col("posted")), col("fetched_at"))
    )
    numeric_features = (
        _clamped_log1p(col(name)) for name in ("followers", "posts", "duration", "tags")
    )
    boolean_features = map(col, ("verified", "own_sound", "paid"))
    in_test_period = try_subtract(lit(max_posted), col("posted")) < TEST_PERIOD_SECONDS
    features_df = videos.select(
        "video_id",
        when(in_test_period, "test").otherwise("train").alias("split"),
        log1p("plays").alias("label"),
        build_feature_vector(
            log_age, log_age**2, *numeric_features, *boolean_features
        ).alias("features"),
    )
    train_df = features_df.filter("split = 'train'")
    predictions = _fit_and_predict(warehouse, "expected_plays", train_df, features_df)
    train_mean = train_df.agg(avg("label")).first()[0]
    report_metrics(
        warehouse,
        "expected_plays",
        predictions.filter("split = 'test'"),
        rmse=root_mean_square(col("label") - col("prediction")),
        baseline_rmse=root_mean_square(col("label") - train_mean),
    )
    return predictions.selectExpr(
        "video_id", "split", "label AS log_plays", "prediction AS predicted_log_plays"
    )


def forecast_plays(
    warehouse: Warehouse, facts: DataFrame, videos: DataFrame
) -> DataFrame:
    """Forecast plays at each video's last daily snapshot, training on changes between earlier ones.

    Plays roughly follow a power law in age, so the main feature is the change in log age. The
    others indicate whether the previous snapshot was an outlier relative to earlier ones.
    """

    def lag(column: str, offset: int = 1) -> Column:
        return F.lag(column, offset).over(video_day_window())

    history_window = video_day_window().rowsBetween(Window.unboundedPreceding, -1)
    log_age_delta = col("log_age") - lag("log_age")
    features = {
        "ageing": log_age_delta,
        "ageing_by_age": log_age_delta * lag("log_age"),
        "wait": when(
            log_age_delta.isNull(),
            _clamped_log1p(hours_between(lag("target_at"), col("target_at"))),
        ),
        "last_growth": lag("log_plays") - lag("log_plays", 2),
        "last_ageing": lag("log_age") - lag("log_age", 2),
        "below_peak": F.max("log_plays").over(history_window) - lag("log_plays"),
    }
    snapshots = (
        get_end_of_day_snapshots(facts)
        .join(videos.select("video_id", "create_time"), "video_id", "left")
        .select(
            "video_id",
            "snapshot_day",
            col("created_at").alias("target_at"),
            col("play_count").alias("actual_plays"),
            log1p("play_count").alias("log_plays"),
            _clamped_log1p(hours_between(col("create_time"), col("created_at"))).alias(
                "log_age"
            ),
        )
    )
    deltas = materialize(
        snapshots.withColumns(
            {
                **features,
                "previous_plays": lag("actual_plays"),
                "label": col("log_plays") - lag("log_plays"),
                "held_out": lead("snapshot_day").over(video_day_window()).isNull(),
            }
        ).filter("previous_plays IS NOT NULL")
    ).withColumn("features", build_feature_vector(*map(col, features)))

    predictions = _fit_and_predict(
        warehouse, "forecast", deltas.filter("NOT held_out"), deltas.filter("held_out")
    )
    log_growth = greatest("prediction", lit(0.0))
    predicted_log_plays = least(
        log1p("previous_plays") + log_growth, lit(MAX_LOG_PLAYS)
    )
    report_metrics(
        warehouse,
        "forecast",
        predictions,
        rmse=root_mean_square(col("log_plays") - predicted_log_plays),
        baseline_rmse=root_mean_square(col("label")),
    )
    return predictions.withColumn("predicted_plays", expm1(predicted_log_plays)).select(
        "video_id", "target_at", "previous_plays", "actual_plays", "predicted_plays"
    )


def _clamped_log1p(value: Column) -> Column:
    return log1p(null_if_negative(value))


def _fit_and_predict(
    warehouse: Warehouse, name: str, train_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Fit and save a ridge model, then score ``df``. Predictions are null without training data."""
    if train_df.isEmpty():
        return df.withColumn("prediction", lit(None).cast("double"))
    model = LinearRegression(regParam=RIDGE_REG_PARAM).fit(train_df)
    return save_and_reload_model(warehouse, name, model).transform(df)


def play_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's expected plays to identify over- and under-performers."""
    return expected_plays(
        Warehouse.scratch(spark), read_table(spark, data_dir, CRAWL_ITEMS)
    )


def video_play_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each video's plays one crawl ahead, backtested on its latest crawl."""
    facts = read_table(spark, data_dir, FACT_VIDEOS)
    return forecast_plays(
        Warehouse.scratch(spark), facts, read_table(spark, data_dir, DIM_VIDEOS)
    )
