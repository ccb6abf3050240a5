"""Analysis of the directed graph of mentions between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, greatest, least

from clipmill.analytics.snapshots import get_current_authors
from clipmill.graph.algorithms import (
    connected_components,
    find_nearest_seeds,
    page_rank,
)
from clipmill.operators.lookup import lookup_join
from clipmill.schemas import CRAWL_ITEMS
from clipmill.sources.tables import read_table


def extract_mentions(items: DataFrame) -> DataFrame:
    """Extract each mention of a ``target`` by a ``source`` author, excluding self-mentions."""
    return items.select(
        col("author_meta.id").alias("source"),
        explode("detailed_mentions.id").alias("target"),
        col("id").alias("video_id"),
        "fetched_at",
    ).filter("source != target")


def build_distinct_edges(items: DataFrame) -> DataFrame:
    return extract_mentions(items).select("source", "target").distinct()


def get_crawled_accounts(items: DataFrame) -> DataFrame:
    return items.select(col("author_meta.id").alias("account_id")).dropna().distinct()


def build_weighted_edges(items: DataFrame) -> DataFrame:
    """Aggregate mentions into edges with a video count and first and last seen timestamps.

    Also flags whether each edge is mutual and whether its target account was crawled.
    """
    pair_window = Window.partitionBy(
        least("source", "target"), greatest("source", "target")
    )
    edges = (
        extract_mentions(items)
        .groupBy("source", "target")
        .agg(
            count_distinct("video_id").alias("videos"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("is_mutual", count("*").over(pair_window) == 2)
    )
    crawled = get_crawled_accounts(items).selectExpr(
        "account_id AS target", "true AS crawled"
    )
    return lookup_join(
        edges, {"target": crawled}, spread_by="source", hot_in=extract_mentions(items)
    ).select(
        col("source").alias("author_id"),
        col("target").alias("mentioned_id"),
        "videos",
        "first_seen",
        "last_seen",
        "is_mutual",
        col("crawled").isNotNull().alias("mentioned_is_crawled"),
    )


def find_account_components(items: DataFrame) -> DataFrame:
    """Return each account with its connected component's ID (the smallest account ID) and size."""
    components = connected_components(build_distinct_edges(items)).withColumnRenamed(
        "node", "account_id"
    )
    component_stats = components.groupBy("component").agg(
        F.min("account_id").alias("component_id"), count("*").alias("component_size")
    )
    isolated = (
        get_crawled_accounts(items)
        .join(components, "account_id", "left")
        .filter("component IS NULL")
    )
    return (
        lookup_join(components, {"component": component_stats}, spread_by="account_id")
        .drop("component")
        .union(isolated.selectExpr("account_id", "account_id", "1L"))
    )


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted edges of the mention graph and flag mutual mentions."""
    return build_weighted_edges(read_table(spark, data_dir, CRAWL_ITEMS))


def mention_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the mention graph, using 20 iterations."""
    ranks = page_rank(
        build_distinct_edges(read_table(spark, data_dir, CRAWL_ITEMS)), iterations=20
    )
    return ranks.selectExpr(
        "node AS account_id", "rank AS influence", "in_degree", "out_degree"
    )


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mention graph."""
    return find_account_components(read_table(spark, data_dir, CRAWL_ITEMS))


def verified_mention_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mention hops from the nearest verified author to each reachable account."""
    items = read_table(spark, data_dir, CRAWL_ITEMS)
    verified = get_current_authors(items, verified="author_meta.verified").filter(
        "verified"
    )
    distances = find_nearest_seeds(
        build_distinct_edges(items), verified.select("author_id")
    )
    return distances.toDF("account_id", "hops", "nearest_seed")
