"""Reconciliation of staging against the run log, and staging backlog reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    octet_length,
    when,
)

from clipmill.functions.run_files import base_name
from clipmill.operators.lookup import lookup_join
from clipmill.plans.extract import BOTH_LAYOUTS, pending_rows, with_fields
from clipmill.plans.reports import SUCCESS
from clipmill.schemas import CONTROL_LOG, LONG, STAGING_RAW, TIMESTAMP
from clipmill.sources.tables import Warehouse, read_table

RECOUNT_TIME = datetime(2026, 1, 1)


def count_staged_rows(staging: DataFrame) -> DataFrame:
    """Count staged and pending rows per file name."""
    return (
        staging.filter("file_path IS NOT NULL")
        .groupBy(base_name(col("file_path")).alias("file_name"))
        .agg(
            count("*").alias("staged_rows"),
            count_if(~col("processed")).alias("pending_rows"),
        )
    )


def reconcile(run_log: DataFrame, staging: DataFrame) -> DataFrame:
    """Compare logged and staged row counts for every file staged or logged as successful."""
    logged_files = (
        run_log.filter((col("status") == SUCCESS) & col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(
            count("*").alias("log_rows"),
            max_by("total_record", "id").cast(LONG).alias("logged_records"),
        )
    )
    expected_count = col("logged_records")
    staged_count = col("staged_rows")
    verdict = (
        when(col("log_rows") == 0, "not_logged")
        .when(expected_count.isNull(), "count_unknown")
        .when(staged_count == expected_count, "ok")
        .when(staged_count == 0, "not_staged")
        .when(staged_count < expected_count, "short")
        .otherwise("excess")
    )
    return (
        logged_files.join(count_staged_rows(staging), "file_name", "full")
        .fillna(0, ["log_rows", "staged_rows", "pending_rows"])
        .withColumn("verdict", verdict)
    )


def correct_log_counts(
    run_log: DataFrame, staging: DataFrame, now: datetime
) -> DataFrame:
    """Correct the logged counts of staged files, setting ``update_at`` only on changed rows."""
    staged_count = col("staged_rows")
    needs_update = (
        (col("status") == SUCCESS)
        & (staged_count > 0)
        & ~staged_count.eqNullSafe(col("total_record"))
    )
    log_with_counts = lookup_join(
        run_log, {"file_name": count_staged_rows(staging)}, spread_by="id"
    )
    return log_with_counts.withColumns(
        {
            "total_record": when(needs_update, staged_count).otherwise(
                col("total_record")
            ),
            "update_at": when(needs_update, lit(str(now)).cast(TIMESTAMP)).otherwise(
                col("update_at")
            ),
        }
    ).select(*run_log.columns)


def summarize_backlog(staging: DataFrame) -> DataFrame:
    """Summarise pending rows per device and fetch day, including counts of missing merge keys."""
    return (
        with_fields(pending_rows(staging), ["video_id", "creator_id"], BOTH_LAYOUTS)
        .groupBy("device_id", col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            count("*").alias("pending_rows"),
            F.sum(octet_length("raw_json")).alias("pending_bytes"),
            F.min("id").alias("first_id"),
            count_if(isnull("video_id")).alias("without_video"),
            count_if(isnull("creator_id")).alias("without_creator"),
        )
    )


def staging_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the transform backlog and how many of its rows lack merge keys."""
    return summarize_backlog(read_table(spark, data_dir, STAGING_RAW))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, partial, duplicate and unlogged loads per file."""
    run_log = read_table(spark, data_dir, CONTROL_LOG)
    return reconcile(run_log, read_table(spark, data_dir, STAGING_RAW))


def run_log_recount(
    spark: SparkSession, data_dir: str, now: datetime = RECOUNT_TIME
) -> DataFrame:
    """Write the run log with corrected record counts and flag the rows that changed."""
    table = Warehouse.scratch(spark, data_dir, CONTROL_LOG)[CONTROL_LOG]
    original_log = table.read()
    table.replace(
        correct_log_counts(original_log, read_table(spark, data_dir, STAGING_RAW), now)
    )
    old_counts = original_log.select("id", col("total_record").alias("old_total"))
    return (
        table.read()
        .join(old_counts, "id")
        .select(
            "id",
            col("total_record").cast(LONG),
            "created_at",
            "update_at",
            expr("total_record IS DISTINCT FROM old_total").alias("changed"),
        )
    )
