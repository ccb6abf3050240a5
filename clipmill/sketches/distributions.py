"""Approximate quantiles and heavy hitters, each computed in a single pass with bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from clipmill.functions.hashtags import normalize_tags
from clipmill.schemas import CRAWL_ITEMS, FACT_VIDEOS
from clipmill.sources.tables import read_table

# Per-task sketches are first merged into this many buckets so that no task receives all of them.
MERGE_BUCKETS = 256


def estimate_play_quantiles(
    facts_df: DataFrame, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate daily play count percentiles with a relative rank error of at most ``rank_error``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        facts_df.filter("date_key IS NOT NULL AND play_count >= 0")
        .groupBy("date_key")
        .agg(
            count("*").alias("snapshots"),
            percentile_approx("play_count", quantiles, int(1 / rank_error)).alias(
                "approx_plays"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("date_key", "snapshots", inline(arrays_zip("pct", "approx_plays")))
        .select("date_key", "pct", "snapshots", "approx_plays")
    )


def find_frequent_tags(items_df: DataFrame, share: float, error: float) -> DataFrame:
    """Return all tags with at least ``share`` of total uses, and none below ``share - error``.

    A frequent-items sketch with k counters has an error below 4 / k of the total. The sketch is
    sized for half the allowed error, and the threshold is the midpoint of the tolerance interval.
    """
    threshold = share - error / 2
    num_counters = int(8 / error)
    max_tags = int(1 / (share - error))
    top_tags = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_tags})"
    )
    return (
        items_df.select(explode(normalize_tags(col("hashtags.name"))).alias("tag"))
        .withColumn("merger", spark_partition_id() % MERGE_BUCKETS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(tag, {num_counters}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant: on empty input, a global aggregate combines zero sketches and fails.
        .groupBy(lit("all"))
        .agg(top_tags.alias("top"), F.sum("n").alias("total_uses"))
        .select(inline("top").alias("tag", "approx_uses"), "total_uses")
        .filter(col("approx_uses") >= threshold * col("total_uses"))
    )


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of play counts in each day's snapshots."""
    return estimate_play_quantiles(
        read_table(spark, data_dir, FACT_VIDEOS), (50, 90, 99), rank_error=0.001
    )


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hashtags that account for at least 0.5% of all tag uses."""
    return find_frequent_tags(
        read_table(spark, data_dir, CRAWL_ITEMS), share=0.005, error=0.001
    )
