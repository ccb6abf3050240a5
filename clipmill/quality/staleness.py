"""Staleness checks for late-arriving sightings and decreasing counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from clipmill.functions.text import null_if_negative
from clipmill.functions.times import seconds_between
from clipmill.operators.ordered import OrderedGroups, max_before, previous, scan
from clipmill.schemas import COUNTERS, CRAWL_ITEMS, FACT_VIDEOS
from clipmill.sources.tables import read_table


def find_late_arrivals(items_df: DataFrame) -> DataFrame:
    """Return videos with a sighting that arrived after a more recently fetched one.

    ``is_stale`` flags videos whose last arrival is late, meaning that a merge in arrival order
    would keep outdated counters.
    """
    sightings_df = items_df.filter("id IS NOT NULL").select(
        col("id").alias("video_id"), "seq", "fetched_at", "play_count"
    )
    fetched_at = col("fetched_at")
    prior_max_fetched_at = col("newest_before")
    is_late = coalesce(prior_max_fetched_at > fetched_at, lit(False))
    lateness = when(
        is_late, seconds_between(fetched_at, prior_max_fetched_at).cast("bigint")
    )
    return (
        OrderedGroups(sightings_df, ["video_id"], ["seq"])
        .scan(sightings_df.distinct(), newest_before=max_before(fetched_at))
        .groupBy("video_id")
        .agg(
            count("*").alias("sightings"),
            count_if(is_late).alias("late_rows"),
            F.max(lateness).alias("max_lateness_seconds"),
            max_by(is_late, "seq").alias("is_stale"),
            max_by("play_count", "seq").alias("kept_play_count"),
            max_by("play_count", when(~is_late, col("seq"))).alias("newest_play_count"),
        )
        .filter("late_rows > 0")
    )


def find_counter_decreases(facts_df: DataFrame) -> DataFrame:
    """Return one row per snapshot and counter that decreased from its previous known value."""
    running_aggs, comparisons = {}, []
    for counter in COUNTERS:
        value = null_if_negative(col(counter))
        observation = when(
            value.isNotNull(), struct("interaction_id", value.alias("value"))
        )
        running_aggs[f"previous_{counter}"] = previous(observation)
        running_aggs[f"peak_{counter}"] = max_before(value)
        comparisons.append(
            struct(
                lit(counter).alias("counter_name"),
                "video_id",
                col(f"previous_{counter}.interaction_id").alias("previous_id"),
                col(f"previous_{counter}.value").alias("previous_value"),
                value.alias("current_value"),
                col(f"peak_{counter}").alias("peak_value"),
            )
        )
    snapshots_df = facts_df.filter("video_id IS NOT NULL AND created_at IS NOT NULL")
    return (
        scan(
            snapshots_df, ["video_id"], ["created_at", "interaction_id"], **running_aggs
        )
        .select("interaction_id", inline(array(*comparisons)))
        .filter("current_value < previous_value")
    )


def late_sighting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the videos whose sightings arrived out of order."""
    return find_late_arrivals(read_table(spark, data_dir, CRAWL_ITEMS))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the snapshots in which a cumulative counter decreased."""
    return find_counter_decreases(read_table(spark, data_dir, FACT_VIDEOS))
