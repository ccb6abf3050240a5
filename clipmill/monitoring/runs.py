"""Source health metrics computed from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from clipmill.functions.times import CRAWLER_ZONE, seconds_between, utc_to_local
from clipmill.operators.ordered import previous, scan
from clipmill.plans.registry import filter_active_sources
from clipmill.plans.reports import FAILED, SUCCESS
from clipmill.schemas import CONFIG_LOG, CONTROL_LOG
from clipmill.sources.tables import read_table

DAILY_SCHEDULE = "0 8 * * *"


def compute_daily_health(run_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute run and record counts, success rate and top failing step per source and day."""
    succeeded = col("status") == SUCCESS
    failed = col("status") == FAILED
    metrics = {
        "runs": count("*"),
        "successes": count_if(succeeded),
        "failures": count_if(failed),
        "records": zeroifnull(F.sum(when(succeeded, col("total_record")))),
        "empty_runs": count_if(succeeded & (col("total_record") == 0)),
    }
    step_metrics = (
        run_log.filter("extract_time IS NOT NULL")
        .groupBy(
            "id_config",
            col("extract_time").cast("date").alias("run_day"),
            when(failed, col("file_name")).alias("step"),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    failure_sort_key = when(col("step").isNotNull(), struct(-col("failures"), "step"))
    return (
        step_metrics.groupBy("id_config", "run_day")
        .agg(
            min_by("step", failure_sort_key).alias("top_failed_step"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .join(registry.select("id_config", "source_name"), "id_config", "left")
        .select(
            "id_config",
            "run_day",
            "source_name",
            "runs",
            "successes",
            "failures",
            (col("successes") / col("runs")).alias("success_rate"),
            "records",
            "empty_runs",
            "top_failed_step",
        )
    )


def find_outages(run_log: DataFrame) -> DataFrame:
    """Group each source's consecutive failures into outages, with cause and recovery time.

    Runs with the same previous success form one group: an outage and the success that ends it.
    """
    runs = run_log.filter("id_config IS NOT NULL AND extract_time IS NOT NULL").filter(
        col("status").isin(SUCCESS, FAILED)
    )
    failed = col("status") == FAILED
    extract_time = col("extract_time")
    order_cols = ["extract_time", "id"]
    return (
        scan(
            runs,
            ["id_config"],
            order_cols,
            last_success=previous(when(~failed, col("id"))),
        )
        .groupBy("id_config", "last_success")
        .agg(
            F.min(struct(*order_cols, "file_name")).alias("first"),
            F.max(when(failed, extract_time)).alias("last_failed_at"),
            count_if(failed).alias("failures"),
            F.max(when(~failed, extract_time)).alias("recovered_at"),
        )
        .filter("failures > 0")
        .select(
            col("first.id").alias("first_log_id"),
            "id_config",
            col("first.file_name").alias("first_step"),
            col("first.extract_time").alias("started_at"),
            "last_failed_at",
            "failures",
            "recovered_at",
        )
        .withColumn(
            "downtime_seconds",
            seconds_between(col("started_at"), col("recovered_at")).cast("bigint"),
        )
    )


def find_missed_days(
    registry: DataFrame, run_log: DataFrame, schedule: str, timezone: str
) -> DataFrame:
    """Return local dates with no successful run for each active source on a daily ``schedule``.

    A crawl is expected on every date from the earliest to the latest in the whole log.
    """
    runs = run_log.withColumn(
        "day", utc_to_local(col("extract_time"), timezone).cast("date")
    )
    date_range = runs.agg(sequence(F.min("day"), F.max("day"))).scalar()
    expected_runs = (
        filter_active_sources(registry)
        .filter(col("schedule_time") == schedule)
        .select("id_config", date_range.alias("days"))
        .select("id_config", explode("days").alias("day"))
    )
    daily_runs = runs.groupBy("id_config", "day").agg(
        count("*").alias("attempts"),
        F.max(when(col("status") == SUCCESS, col("day"))).alias("success_day"),
    )
    cumulative_window = Window.partitionBy("id_config").orderBy("day")
    return (
        expected_runs.join(daily_runs, ["id_config", "day"], "left")
        .withColumn("last_success_day", F.max("success_day").over(cumulative_window))
        .filter("success_day IS NULL")
        .select(
            "id_config",
            col("day").alias("missed_day"),
            zeroifnull("attempts").alias("attempts"),
            "last_success_day",
        )
    )


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily crawl health for each source."""
    run_log = read_table(spark, data_dir, CONTROL_LOG)
    return compute_daily_health(run_log, read_table(spark, data_dir, CONFIG_LOG))


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's outages with their cause, duration and recovery time."""
    return find_outages(read_table(spark, data_dir, CONTROL_LOG))


def missed_crawl_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an active source on the daily schedule had no successful crawl."""
    registry = read_table(spark, data_dir, CONFIG_LOG)
    run_log = read_table(spark, data_dir, CONTROL_LOG)
    return find_missed_days(registry, run_log, DAILY_SCHEDULE, CRAWLER_ZONE)
