"""Sessionization and failure alerts for crawler devices, from a stream of finished attempts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from clipmill.operators.lineage import temporary_table
from clipmill.operators.ordered import previous, scan, sum_before
from clipmill.schemas import (
    CRAWL_RUNS,
    DATE,
    LONG,
    TEXT,
    TIMESTAMP,
    TableSpec,
    array_of,
    struct_of,
)
from clipmill.sources.tables import Warehouse, read_table
from clipmill.streaming.replay import ReplaySource, replay
from clipmill.streaming.runner import start_stream

DEVICE = ("device_id",)
ATTEMPT_ORDER = ("attempt_id",)

# Sessions are stored per device and day. Sessions that span midnight are merged on read.
SESSION_FIELDS = dict(
    session_start=TIMESTAMP, session_end=TIMESTAMP, attempts=LONG, failures=LONG
)
SESSION_DAYS = TableSpec(
    "device_session_days",
    dict(day=DATE, device_id=TEXT, sessions=array_of(struct_of(**SESSION_FIELDS))),
    key=("day", "device_id"),
    partition_by="day",
)
DEVICE_ALERTS = TableSpec(
    "device_alerts",
    dict(
        attempt_id=LONG,
        device_id=TEXT,
        alert=TEXT,
        alert_at=TIMESTAMP,
        failures=LONG,
        failed_step=TEXT,
    ),
)
FAILURE_STREAKS = TableSpec(
    "failure_streaks", dict(device_id=TEXT, failures=LONG), key=DEVICE
)

SESSION_GAP = "30 minutes"


def start_device_sessions(
    warehouse: Warehouse,
    runs: DataFrame,
    every: str | None = None,
    gap: str = SESSION_GAP,
) -> StreamingQuery:
    """Incrementally sessionize attempts by device. Late attempts may extend or merge sessions.

    Each batch upserts one row per device and day that it contains. Attempts in the same tumbling
    window of length ``gap`` always share a session, so they are pre-aggregated by window to reduce
    the data shuffled for high-volume devices.
    """
    table = warehouse[SESSION_DAYS]

    def write_batch(batch_df: DataFrame, label: str) -> None:
        day = col("finished_at").cast(DATE).alias("day")
        windowed_df = batch_df.groupBy(
            day, "device_id", F.window("finished_at", gap)
        ).agg(
            F.min("finished_at").alias("session_start"),
            F.max("finished_at").alias("session_end"),
            count("*").alias("attempts"),
            count("failed_step").alias("failures"),
        )
        keys = SESSION_DAYS.key
        with temporary_table(windowed_df.drop("window")) as new_df:
            existing_df = table.touched_by(new_df).select(*keys, inline("sessions"))
            device_days = _merge_sessions(
                new_df.unionByName(existing_df), keys, gap
            ).groupBy(*keys)
            sessions = collect_list(struct(*SESSION_FIELDS)).alias("sessions")
            table.upsert(device_days.agg(sessions), label=label)

    return start_stream(runs, warehouse, table.spec.name, write_batch, every)


def read_device_sessions(warehouse: Warehouse, gap: str = SESSION_GAP) -> DataFrame:
    """Read the current sessions. ``gap`` must match the value the stream was started with."""
    sessions_df = warehouse[SESSION_DAYS].read().select(*DEVICE, inline("sessions"))
    return _merge_sessions(sessions_df, DEVICE, gap)


def _merge_sessions(sessions_df: DataFrame, keys: Sequence[str], gap: str) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap`` apart.

    Elapsed time bounds the number of partial sessions per device, so a plain window cannot skew.
    """
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_prior_end + expr(f"INTERVAL {gap}")
    return (
        sessions_df.withColumn("opens", is_new_session)
        .withColumn("number", count_if("opens").over(window))
        .groupBy(*keys, "number")
        .agg(
            F.min("session_start"),
            F.max("session_end"),
            F.sum("attempts"),
            F.sum("failures"),
        )
        .drop("number")
        .toDF(*keys, *SESSION_FIELDS)
    )


def count_prior_failures(streaks_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``failed_before``, the running count of the device's earlier failures, to each attempt.

    Each stored streak seeds the count as a row with a null ``attempt_id``, which sorts first.
    """
    attempts = runs.withColumn("failures", col("failed_step").isNotNull().cast(LONG))
    timeline = attempts.unionByName(streaks_df, allowMissingColumns=True)
    return scan(
        timeline, DEVICE, ATTEMPT_ORDER, failed_before=sum_before(col("failures"))
    )


def with_streaks(failure_counts_df: DataFrame) -> DataFrame:
    """Add ``streak``, the length of the failure streak that each attempt extends or ends.

    Expects the output of ``count_prior_failures``.
    """
    at_last_success = previous(when(col("failures") == 0, col("failed_before")))
    streak = col("failed_before") + col("failures") - zeroifnull("at_last_success")
    return (
        scan(failure_counts_df, DEVICE, ATTEMPT_ORDER, at_last_success=at_last_success)
        .filter("attempt_id IS NOT NULL")
        .withColumn("streak", streak)
    )


def raise_alerts(warehouse: Warehouse, limit: int, runs: DataFrame, label: str) -> None:
    """Append the alerts for a batch of attempts, then upsert each device's current streak."""
    state_table = warehouse[FAILURE_STREAKS]
    failed = col("failures") > 0
    streak = col("streak")
    columns = {
        "alert": when(failed & (streak == limit), "down").when(
            ~failed & (streak >= limit), "recovered"
        ),
        "alert_at": col("finished_at"),
        "failures": streak,
    }
    with temporary_table(
        count_prior_failures(state_table.read(), runs)
    ) as failure_counts_df:
        attempts = with_streaks(failure_counts_df)
        warehouse[DEVICE_ALERTS].append(
            attempts.withColumns(columns).dropna(subset="alert"), label
        )
        current_streak = when(failed, streak).otherwise(0).alias("failures")
        state_table.upsert(
            attempts.select(*DEVICE, *ATTEMPT_ORDER, current_streak),
            ATTEMPT_ORDER,
            label,
        )


def start_failure_alerts(
    warehouse: Warehouse, runs: DataFrame, every: str | None = None, limit: int = 3
) -> StreamingQuery:
    """Raise one alert when a device fails ``limit`` times in a row, and one when it recovers.

    ``runs`` must arrive in ``attempt_id`` order. The state is one counter per device.
    """
    attempts = runs.select("attempt_id", "device_id", "finished_at", "failed_step")
    write_batch = partial(raise_alerts, warehouse, limit)
    return start_stream(attempts, warehouse, DEVICE_ALERTS.name, write_batch, every)


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crawl attempts into sessions per device, to reveal bursts of manual retries."""
    source = ReplaySource(read_table(spark, data_dir, CRAWL_RUNS), "attempt_id")
    warehouse = Warehouse.scratch(spark)
    replay(partial(start_device_sessions, warehouse, source.stream), source.deliver)
    return read_device_sessions(warehouse)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crawl attempts, and return every alert that they raise."""
    source = ReplaySource(read_table(spark, data_dir, CRAWL_RUNS), "attempt_id")
    warehouse = Warehouse.scratch(spark)
    replay(partial(start_failure_alerts, warehouse, source.stream), source.deliver)
    return warehouse[DEVICE_ALERTS].read()
