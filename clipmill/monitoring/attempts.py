"""Checks for silent failures in crawl attempts that reported success."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count_distinct,
    explode,
    when,
)

from clipmill.operators.lookup import lookup_join
from clipmill.plans.crawl import landing_paths
from clipmill.plans.reports import run_outcomes
from clipmill.schemas import CRAWL_ITEMS, CRAWL_RUNS
from clipmill.sources.tables import read_table


def find_overwritten_files(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Return successful attempts whose landing file was overwritten by a later attempt.

    File names contain only the device and a timestamp in seconds, so two attempts can collide.
    """
    landing_files = landing_paths(run_outcomes(runs, items))
    latest_attempts = landing_files.groupBy("file_path").agg(
        F.max("attempt_id").alias("kept_attempt_id")
    )
    return (
        lookup_join(
            landing_files, {"file_path": latest_attempts}, spread_by="attempt_id"
        )
        .filter("attempt_id < kept_attempt_id")
        .selectExpr(
            "attempt_id", "file_path", "kept_attempt_id", "total_record AS lost_items"
        )
    )


def compare_results_to_requests(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Compare requested and returned item counts per successful attempt and search tag."""
    requests = runs.filter("failed_step IS NULL").select(
        "attempt_id",
        explode(array_distinct(array_compact("search_tags"))).alias("tag"),
        col("results_per_page").alias("requested"),
    )
    results = items.groupBy("attempt_id", col("search_hashtag.name").alias("tag")).agg(
        count_distinct("seq").alias("returned")
    )
    requested = col("requested")
    returned = col("returned")
    verdict = (
        when(requested.isNull(), "unknown")
        .when(returned == 0, "empty")
        .when(returned < requested, "short")
        .when(returned > requested, "excess")
        .otherwise("ok")
    )
    return (
        requests.join(results, ["attempt_id", "tag"], "left")
        .fillna(0, "returned")
        .withColumn("verdict", verdict)
    )


def overwritten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that lost their items to a landing file name collision."""
    runs = read_table(spark, data_dir, CRAWL_RUNS)
    items = read_table(spark, data_dir, CRAWL_ITEMS)
    return find_overwritten_files(runs, items)


def search_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the scraper returned the requested number of items for each tag."""
    runs = read_table(spark, data_dir, CRAWL_RUNS)
    items = read_table(spark, data_dir, CRAWL_ITEMS)
    return compare_results_to_requests(runs, items)
