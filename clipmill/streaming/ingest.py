"""Streaming ingestion jobs: files to staging, staging to current state, and items to facts."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial
from threading import Lock
from time import monotonic

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from clipmill.functions.run_files import base_name, named_time
from clipmill.functions.times import date_key
from clipmill.operators.constraints import union_all
from clipmill.operators.lookup import lookup_join
from clipmill.operators.merge import deduplicate_by_key
from clipmill.plans.extract import BOTH_LAYOUTS, FLAT_ONLY, Layout, pending_rows
from clipmill.plans.sightings import from_items, quarantine
from clipmill.plans.staging import FILE_LOG, QUARANTINED, file_states, stage_files
from clipmill.plans.star import to_facts
from clipmill.plans.transform import (
    flagged_staging,
    merge_creators_and_videos,
    run_transform,
    with_current_state,
)
from clipmill.schemas import (
    CRAWL_ITEMS,
    CREATORS,
    DIM_AUTHORS,
    DIM_VIDEOS,
    ENRICHED_FACTS,
    FACT_VIDEOS,
    LANDING_FILES,
    STAGING_RAW,
    VIDEOS,
)
from clipmill.session import run_concurrently, session_settings
from clipmill.sources.files import (
    list_files,
    unwatched,
    watch_files,
    watching_settings,
    write_files,
)
from clipmill.sources.folders import make_folder, new_scratch_folder
from clipmill.sources.tables import Warehouse, read_table
from clipmill.streaming.replay import (
    NUM_DELIVERIES,
    ReplaySource,
    delivery_number,
    replay,
)
from clipmill.streaming.runner import start_stream


class StreamingWarehouse:
    """Run the streams that stage landing files and transform the warehouse's staging table.

    Spark's file source never reports empty, hidden or modified files. A *sweep*, the library's own
    full directory listing, picks those up. One runs with the first micro-batch, and ``run``
    triggers another every ``sweep_seconds``. A lock serializes the streams and sweeps.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing_root: str,
        zone: str = "UTC",
        sweep_seconds: float = 600,
        max_files: int = 100_000,
    ) -> None:
        self._warehouse = warehouse
        self._root = landing_root
        self._zone = zone
        self._sweep_seconds = sweep_seconds
        self._max_files = max_files
        self._next_sweep, self._turn = monotonic(), Lock()

    def start_staging(self, every: str | None = None) -> StreamingQuery:
        """Stage each file in the landing folder exactly once, no matter how late it arrives."""
        files_df = watch_files(self._warehouse.spark, self._root, self._max_files)
        return start_stream(
            files_df,
            self._warehouse,
            "staging",
            lambda batch_df, _: self._stage(batch_df),
            every,
        )

    def start_transform(self, every: str | None = None) -> StreamingQuery:
        """Merge pending rows as they appear in the staging table, and mark them as processed."""
        spark = self._warehouse.spark
        path = self._warehouse[STAGING_RAW].path
        make_folder(spark, path)
        options = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
        staged = spark.readStream.load(
            path, "parquet", "id bigint, processed boolean", **options
        )

        def write_batch(batch_df: DataFrame, _: str) -> None:
            # The ledger determines what to merge, as compaction and failed writes also add files.
            if not batch_df.isEmpty():
                self._transform()

        return start_stream(
            pending_rows(staged), self._warehouse, "staged_rows", write_batch, every
        )

    def run(self, every: str | None = None, transform: bool = True) -> None:
        """Process all available input or, if ``every`` is set, run until a query is stopped."""
        spark = self._warehouse.spark
        start_fns = [self.start_staging, self.start_transform][: 1 + transform]
        with session_settings(spark, watching_settings(spark)), ExitStack() as cleanup:
            queries = []
            for start_query in start_fns:
                queries.append(start_query(every))
                cleanup.callback(queries[-1].stop)
                if not every:
                    queries[-1].awaitTermination()
            while True:
                terminated = any(query.awaitTermination(1) for query in queries)
                if (self._stage(None) or terminated) and transform:
                    self._transform()
                if terminated:
                    return

    def _stage(self, new_files_df: DataFrame | None) -> bool:
        """Stage the stream's new files and run a sweep if due. Return False if neither applies."""
        with self._turn:
            listings = [] if new_files_df is None else [new_files_df]
            if monotonic() >= self._next_sweep:
                all_files_df = list_files(self._warehouse.spark, self._root)
                quarantined = (
                    self._warehouse[FILE_LOG]
                    .read()
                    .filter(col("status") == QUARANTINED)
                )
                retry_df = quarantined.selectExpr(
                    "file_path", "true AS retried"
                ).distinct()
                candidates_df = all_files_df.join(retry_df, "file_path", "left")
                listings.append(
                    candidates_df.filter(unwatched() | col("retried")).drop("retried")
                )
                self._next_sweep = monotonic() + self._sweep_seconds
            if listings:
                files_df = deduplicate_by_key(
                    union_all(listings), ["file_path"], ["modified", "size"]
                )
                stage_files(self._warehouse, files_df, self._root, self._zone)
            return bool(listings)

    def _transform(self) -> None:
        with self._turn:
            run_transform(self._warehouse, BOTH_LAYOUTS)


def start_transform(
    warehouse: Warehouse,
    staged: DataFrame,
    every: str | None = None,
    layouts: Sequence[Layout] = FLAT_ONLY,
) -> StreamingQuery:
    """Upsert ``creators`` and ``videos`` from a stream of staged rows in id order.

    Intended for externally staged rows, so the checkpoint tracks progress instead of their
    ``processed`` flag. For the warehouse's own staging table, see ``StreamingWarehouse``.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        merge_creators_and_videos(warehouse, batch_df, layouts, label)

    return start_stream(
        pending_rows(staged), warehouse, "transform", write_batch, every
    )


def start_fact_append(
    warehouse: Warehouse, sightings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each sighting to the fact table exactly once, even if it is late or redelivered.

    Rows are deduplicated against the fact table itself, which avoids unbounded streaming state.
    """

    def append_facts(batch_df: DataFrame, label: str) -> None:
        table = warehouse[ENRICHED_FACTS]
        dimensions = {
            "author_id": warehouse[DIM_AUTHORS]
            .read()
            .select("author_id", "author_category"),
            "video_id": warehouse[DIM_VIDEOS]
            .read()
            .selectExpr("video_id", "true AS known_video"),
        }
        facts = lookup_join(
            table.lacking(to_facts(batch_df)),
            dimensions,
            "interaction_id",
            hot_in=batch_df,
        )
        table.append(facts.fillna({"known_video": False}), label)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            warehouse.spark,
            partial(append_facts, batch_df, label),
            partial(quarantine, warehouse, batch_df),
        )

    return start_stream(sightings, warehouse, "facts", write_batch, every)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing files into a watched folder in batches, and return each file's status."""
    warehouse = Warehouse.scratch(spark)
    arrival = date_key(col("modified_at"))
    _replay_files(
        warehouse, read_table(spark, data_dir, LANDING_FILES), arrival, transform=False
    )
    status_df = file_states(warehouse)
    return status_df.select(
        "file_path", "status", "device_id", "fetched_at", "staged_rows"
    )


def stream_ingest_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files through staging and transform. Return each staged row's final state."""
    warehouse = Warehouse.scratch(spark, data_dir, STAGING_RAW, CREATORS, VIDEOS)
    arrival = zeroifnull(date_key(named_time(base_name(col("file_path")))))
    _replay_files(
        warehouse, read_table(spark, data_dir, LANDING_FILES), arrival, transform=True
    )
    staged = with_current_state(warehouse, warehouse[STAGING_RAW].read())
    return flagged_staging(warehouse, staged).select(
        "id",
        "file_path",
        "processed",
        "video_id",
        "creator_id",
        "description",
        "creator_name",
    )


def _replay_files(
    warehouse: Warehouse, files: DataFrame, arrival: Column, transform: bool
) -> None:
    delivery = delivery_number(files, arrival)
    root = new_scratch_folder(warehouse.spark, "landing")
    for delivery_index in range(NUM_DELIVERIES):
        write_files(files.filter(delivery == delivery_index), root)
        StreamingWarehouse(warehouse, root).run(transform=transform)


def stream_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending staged rows through the transform, and return the creators."""
    warehouse = Warehouse.scratch(spark, data_dir, CREATORS, VIDEOS)
    source = ReplaySource(pending_rows(read_table(spark, data_dir, STAGING_RAW)), "id")
    replay(partial(start_transform, warehouse, source.stream), source.deliver)
    return warehouse[CREATORS].read()


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crawled items into the fact table, and return the appended facts."""
    warehouse = Warehouse.scratch(spark, data_dir, FACT_VIDEOS, DIM_AUTHORS, DIM_VIDEOS)
    source = ReplaySource(from_items(read_table(spark, data_dir, CRAWL_ITEMS)), "seq")
    replay(partial(start_fact_append, warehouse, source.stream), source.deliver)
    return warehouse[ENRICHED_FACTS].read().filter("known_video IS NOT NULL")
