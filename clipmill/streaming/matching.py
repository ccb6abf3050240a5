"""Join the stream of crawl items to the stream of finished attempts.

Either side may arrive first, with unbounded delay. Spark's stream-stream join would therefore keep
every item in state indefinitely, and skew all items of a large run into one task. Since each item
belongs to only one attempt, this module buffers an item only if it arrives before that attempt.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clipmill.operators.lineage import temporary_table
from clipmill.operators.lookup import lookup_join
from clipmill.schemas import (
    CRAWL_ITEMS,
    CRAWL_RUNS,
    BOOLEAN,
    LONG,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from clipmill.session import run_concurrently
from clipmill.sources.tables import Warehouse, read_table
from clipmill.streaming.replay import ReplaySource, replay
from clipmill.streaming.runner import start_stream

RUN_DETAILS = dict(device_id=TEXT, run_id=TEXT, source_name=TEXT, run_succeeded=BOOLEAN)

SEEN_ATTEMPTS = TableSpec(
    "seen_attempts",
    dict(attempt_id=LONG, started_at=TIMESTAMP, finished_at=TIMESTAMP, **RUN_DETAILS),
)
EARLY_ITEMS = TableSpec(
    "early_items", dict(seq=LONG, attempt_id=LONG, video_id=TEXT, fetched_at=TIMESTAMP)
)
MATCHED_ITEMS = TableSpec(
    "matched_items", dict(**EARLY_ITEMS.columns, **RUN_DETAILS), key=("seq",)
)


def match_batch(
    warehouse: Warehouse, items: DataFrame, attempts: DataFrame, label: str
) -> None:
    """Join new items to their attempts, and new attempts to previously buffered items.

    Only stored rows with the batch's attempt ids are used, and all writes are append-only.
    """
    seen, buffered, matched = (
        warehouse[s] for s in (SEEN_ATTEMPTS, EARLY_ITEMS, MATCHED_ITEMS)
    )
    # Read the snapshots from before this batch, so retrying a partially written batch is safe.
    known_attempts = _filter_by_batch_attempts(
        seen.read(without=label), items, "started_at"
    ).unionByName(attempts)
    candidate_items = _filter_by_batch_attempts(
        buffered.read(without=label), attempts, "seq"
    ).unionByName(items)
    joined_df = lookup_join(
        candidate_items.distinct(),
        {"attempt_id": known_attempts},
        "seq",
        hot_in=candidate_items,
    )
    with temporary_table(joined_df) as materialized_df:
        matches_df = materialized_df.filter(
            "fetched_at BETWEEN started_at AND finished_at"
        )
        run_concurrently(
            warehouse.spark,
            lambda: matched.append(matched.lacking(matches_df), label),
            lambda: buffered.append(
                materialized_df.filter("started_at IS NULL"), label
            ),
            lambda: seen.append(attempts, label),
        )


def get_unmatched_items(warehouse: Warehouse) -> DataFrame:
    """Return the items whose attempt has not arrived yet."""
    lookups = {"attempt_id": warehouse[SEEN_ATTEMPTS].read().select("attempt_id")}
    return lookup_join(
        warehouse[EARLY_ITEMS].read(), lookups, "seq", how="left_anti"
    ).distinct()


def _filter_by_batch_attempts(
    df: DataFrame, batch_df: DataFrame, salt_col: str
) -> DataFrame:
    """Filter ``df`` to the batch's attempt ids. A range predicate lets the scan skip old files."""
    min_id, max_id = batch_df.agg(F.min("attempt_id"), F.max("attempt_id")).first()
    in_range_df = df.filter(col("attempt_id").between(min_id, max_id))
    ids_df = batch_df.select("attempt_id")
    return lookup_join(
        in_range_df, {"attempt_id": ids_df.distinct()}, salt_col, how="left_semi"
    )


def start_matching(
    warehouse: Warehouse, items: DataFrame, runs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Enrich each item fetched during its attempt with that attempt's device, run and outcome."""
    items = EARLY_ITEMS.conform(items.withColumnRenamed("id", "video_id"))
    runs = SEEN_ATTEMPTS.conform(
        runs.withColumn("run_succeeded", col("failed_step").isNull())
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with temporary_table(batch_df) as df:
            new_items = df.filter("seq IS NOT NULL").select(*EARLY_ITEMS.columns)
            new_attempts = df.filter("seq IS NULL").select(*SEEN_ATTEMPTS.columns)
            match_batch(warehouse, new_items, new_attempts, label)

    combined_df = items.unionByName(runs, allowMissingColumns=True)
    return start_stream(combined_df, warehouse, MATCHED_ITEMS.name, write_batch, every)


def stream_run_item_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crawled items and the finished attempts, and return their matches."""
    items = read_table(spark, data_dir, CRAWL_ITEMS).select(
        "seq", "attempt_id", "id", "fetched_at"
    )
    item_source, run_source = run_concurrently(
        spark,
        partial(ReplaySource, items, "seq"),
        partial(ReplaySource, read_table(spark, data_dir, CRAWL_RUNS), "attempt_id"),
    )
    warehouse = Warehouse.scratch(spark)
    start_query = partial(
        start_matching, warehouse, item_source.stream, run_source.stream
    )
    replay(start_query, item_source.deliver, run_source.deliver)
    return warehouse[MATCHED_ITEMS].read()
