"""Streaming hashtag and video metrics computed from crawl items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    max_by,
    row_number,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from clipmill.functions.hashtags import normalize_tags
from clipmill.functions.times import hours_between
from clipmill.operators.lineage import temporary_table
from clipmill.schemas import CRAWL_ITEMS, DATE, DOUBLE, LONG, TEXT, TIMESTAMP, TableSpec
from clipmill.sources.tables import Table, Warehouse, read_table
from clipmill.streaming.replay import ReplaySource, replay
from clipmill.streaming.runner import start_stream

HASHTAG_WINDOWS = TableSpec(
    "hashtag_windows",
    dict(window_start=TIMESTAMP, tag=TEXT, sightings=LONG, max_play_count=LONG),
    key=("day", "window_start", "tag"),
    lineage=dict(day=DATE),
    partition_by="day",
)
COUNTED_ITEMS = TableSpec("counted_items", dict(seq=LONG), key=("seq",))
VIDEO_VELOCITY = TableSpec(
    "video_velocity",
    dict(
        video_id=TEXT,
        latest_at=TIMESTAMP,
        latest_plays=LONG,
        previous_at=TIMESTAMP,
        previous_plays=LONG,
        plays_per_hour=DOUBLE,
    ),
    key=("video_id",),
    lineage=dict(latest_seq=LONG, previous_seq=LONG),
)


def count_tags_per_window(items: DataFrame, length: str, slide: str) -> DataFrame:
    """Return partial tag counts per sliding window, to be summed by ``merge_window_counts``.

    Tags are pre-aggregated per ``slide``, so only the aggregates are replicated across windows.
    """
    slide_counts = (
        items.withColumn("tag", explode(normalize_tags(col("names"))))
        .withColumn("time", window("fetched_at", slide)["start"])
        .groupBy("time", "tag")
        .agg(count("*").alias("sightings"), F.max("play_count").alias("max_play_count"))
    )
    return slide_counts.withColumn(
        "window_start", window("time", length, slide)["start"]
    ).select(*HASHTAG_WINDOWS.columns, col("window_start").cast(DATE).alias("day"))


def merge_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "tag", "day").agg(
        F.sum("sightings").alias("sightings"),
        F.max("max_play_count").alias("max_play_count"),
    )


def start_hashtag_windows(
    warehouse: Warehouse,
    items: DataFrame,
    every: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain sliding-window hashtag counts. ``length`` must be a multiple of ``slide``.

    Crawl runs can arrive days late and must still be counted, so a watermark cannot close windows.
    To avoid unbounded streaming state, each micro-batch adds its counts to the matching table rows.
    """
    windows_table = warehouse[HASHTAG_WINDOWS]
    counted_table = warehouse[COUNTED_ITEMS]

    def upsert_batch(batch: DataFrame, label: str) -> None:
        with temporary_table(counted_table.lacking(batch.distinct())) as new_items:
            with temporary_table(
                count_tags_per_window(new_items, length, slide)
            ) as counts:
                totals = merge_window_counts(
                    counts.unionByName(windows_table.touched_by(counts))
                )
                windows_table.upsert(totals, label=label)
            counted_table.append(new_items, label)

    item_tags = items.selectExpr(
        "seq", "fetched_at", "hashtags.name AS names", "play_count"
    )
    return start_stream(item_tags, warehouse, HASHTAG_WINDOWS.name, upsert_batch, every)


def update_velocities(velocity_table: Table, items: DataFrame) -> DataFrame:
    """Recompute the row of each video in ``items`` from its new and two stored readings."""
    new_readings = items.filter("id IS NOT NULL AND play_count >= 0").selectExpr(
        "id AS video_id", "fetched_at AS time", "seq", "play_count AS plays"
    )
    old_readings = velocity_table.read(
        keys=new_readings.select("video_id").distinct()
    ).selectExpr(
        "video_id",
        "stack(2, latest_at, latest_seq, latest_plays, previous_at, previous_seq, previous_plays)",
    )
    readings = (
        new_readings.union(old_readings)
        .filter("time IS NOT NULL")
        .groupBy("video_id", "time")
        .agg(F.max("seq").alias("seq"), max_by("plays", "seq").alias("plays"))
    )
    # Spark pushes down the rank limit, so each task shuffles at most two readings per video.
    recency = row_number().over(Window.partitionBy("video_id").orderBy(desc("time")))
    pivot_exprs = (
        F.max(when(col("recency") == rank, col(column))).alias(f"{prefix}_{suffix}")
        for rank, prefix in ((1, "latest"), (2, "previous"))
        for column, suffix in (("time", "at"), ("seq", "seq"), ("plays", "plays"))
    )
    hours = hours_between(col("previous_at"), col("latest_at"))
    return (
        readings.withColumn("recency", recency)
        .filter("recency <= 2")
        .groupBy("video_id")
        .agg(*pivot_exprs)
        .withColumn(
            "plays_per_hour", (col("latest_plays") - col("previous_plays")) / hours
        )
    )


def start_video_velocity(
    warehouse: Warehouse, items: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each video's plays per hour, using its row in the target table as the only state."""

    def upsert_batch(batch: DataFrame, label: str) -> None:
        table = warehouse[VIDEO_VELOCITY]
        table.upsert(update_velocities(table, batch), label=label)

    return start_stream(items, warehouse, VIDEO_VELOCITY.name, upsert_batch, every)


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the crawl items as a stream and count hashtags in sliding 24-hour windows."""
    items = read_table(spark, data_dir, CRAWL_ITEMS)
    source = ReplaySource(
        items.select("seq", "fetched_at", "hashtags", "play_count"), "seq"
    )
    warehouse = Warehouse.scratch(spark)
    replay(partial(start_hashtag_windows, warehouse, source.stream), source.deliver)
    return warehouse[HASHTAG_WINDOWS].read().select(*HASHTAG_WINDOWS.columns)


def stream_video_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the crawl items as a stream and return each video's latest plays per hour."""
    items = read_table(spark, data_dir, CRAWL_ITEMS)
    source = ReplaySource(items.select("seq", "id", "fetched_at", "play_count"), "seq")
    warehouse = Warehouse.scratch(spark)
    replay(partial(start_video_velocity, warehouse, source.stream), source.deliver)
    return warehouse[VIDEO_VELOCITY].read().select(*VIDEO_VELOCITY.columns)
