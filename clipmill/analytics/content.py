"""Usage reports for sounds, effects, subtitles and locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    transform,
    try_subtract,
)

from clipmill.analytics.snapshots import get_current_videos, sum_non_negative
from clipmill.functions.hashtags import remove_empty_elements
from clipmill.functions.text import null_if_empty
from clipmill.functions.times import from_epoch_seconds
from clipmill.operators.lineage import materialize
from clipmill.operators.lookup import lookup_join
from clipmill.schemas import CRAWL_ITEMS
from clipmill.sources.tables import read_table

WEEK_SECONDS = 7 * 24 * 60 * 60


def aggregate_sound_usage(items: DataFrame) -> DataFrame:
    """Aggregate videos, authors and plays per sound, with its first use and first-week videos."""
    videos = materialize(
        get_current_videos(
            items,
            music_id="music_meta.music_id",
            music_name="music_meta.music_name",
            author_id="author_meta.id",
            create_time="create_time",
            play_count="play_count",
        ).filter("music_id != ''")
    )
    create_time = col("create_time")
    usage_record = struct(
        create_time.isNull(), create_time, "video_id", "author_id", "music_name"
    )
    first_uses = videos.groupBy("music_id").agg(F.min(usage_record).alias("first"))
    is_first_week = try_subtract(create_time, col("first.create_time")) < WEEK_SECONDS
    return (
        lookup_join(videos, {"music_id": first_uses}, spread_by="video_id")
        .groupBy("music_id", "first")
        .agg(
            count("*").alias("videos"),
            count_distinct("author_id").alias("authors"),
            sum_non_negative("play_count").alias("plays"),
            count_if(is_first_week).alias("first_week_videos"),
        )
        .select(
            "music_id",
            "first.music_name",
            "videos",
            "authors",
            "plays",
            col("first.video_id").alias("first_video_id"),
            col("first.author_id").alias("first_author_id"),
            from_epoch_seconds(col("first.create_time")).alias("first_used_at"),
            "first_week_videos",
        )
    )


def aggregate_feature_usage(items: DataFrame) -> DataFrame:
    """Aggregate videos and plays per effect sticker and subtitle language, by caption language."""
    # Wrap the language in a struct to make the join null-safe.
    videos = get_current_videos(
        items,
        language=struct("text_language"),
        effect="effect_stickers.sticker_id",
        subtitle="video_meta.subtitle_links.language",
        play_count="play_count",
    )

    def extract_features(kind: str) -> Column:
        return transform(
            array_distinct(remove_empty_elements(coalesce(kind, array()))),
            lambda name: struct(lit(kind).alias("feature_kind"), name.alias("feature")),
        )

    return (
        videos.select(
            "*",
            inline(concat(extract_features("effect"), extract_features("subtitle"))),
        )
        .groupBy("language", "feature_kind", "feature")
        .agg(count("*").alias("videos"), sum_non_negative("play_count").alias("plays"))
        .join(videos.groupBy("language").count(), "language")
        .select(
            "language.text_language",
            "feature_kind",
            "feature",
            "videos",
            (col("videos") / col("count")).alias("video_share"),
            "plays",
        )
    )


def aggregate_by_location(items: DataFrame) -> DataFrame:
    """Roll up geotagged videos, their authors and plays by place, city, country and overall."""

    def code_or_unknown(field: str) -> Column:
        return coalesce(null_if_empty(col(f"location_meta.{field}")), lit("unknown"))

    location_columns = {
        "country_code": code_or_unknown("country_code"),
        "city_code": code_or_unknown("city_code"),
        "location_id": col("location_meta.location_id"),
    }
    grain = lit(["place", "city", "country", "total"])[bit_count(grouping_id())]
    return (
        get_current_videos(
            items,
            **location_columns,
            author_id="author_meta.id",
            play_count="play_count",
        )
        .filter("location_id != ''")
        .rollup(*location_columns)
        .agg(
            grain.alias("grain"),
            count("*").alias("videos"),
            count_distinct("author_id").alias("authors"),
            sum_non_negative("play_count").alias("plays"),
        )
        .select("grain", *location_columns, "videos", "authors", "plays")
    )


def sound_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sound's usage, first use and first-week adoption."""
    return aggregate_sound_usage(read_table(spark, data_dir, CRAWL_ITEMS))


def effect_and_subtitle_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report video counts and plays for each effect sticker and subtitle language."""
    return aggregate_feature_usage(read_table(spark, data_dir, CRAWL_ITEMS))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report videos, authors and plays by place, city and country, with subtotals."""
    return aggregate_by_location(read_table(spark, data_dir, CRAWL_ITEMS))
