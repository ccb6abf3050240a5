"""Tests for the crawl job and its output files."""

import json

import pyarrow as pa
import pytest
from clipmill.plans.registry import register_new_sources
from clipmill.schemas import (
    CONFIG_LOG,
    CONTROL_LOG,
    CRAWL_ITEMS,
    CRAWL_RUNS,
    LANDING_FILES,
)
from clipmill.sources import file_tasks
from clipmill.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import START_TIME, make_attempt, make_df, item


def test_listing_task_does_not_recurse_into_sibling_folders(landing):
    for path in "only/a/1.json", "only/b/2.json", "only/3.json":
        (landing / path).parent.mkdir(parents=True, exist_ok=True)
        (landing / path).write_text("[]")
    root_batch = pa.RecordBatch.from_pylist(
        [{"stored_path": ""}], file_tasks.LISTING_SCHEMA
    )
    listing = pa.Table.from_batches(
        file_tasks.list_folders([root_batch], landing.as_uri(), False)
    )
    assert sorted(listing["stored_path"].to_pylist()) == [
        "/only/3.json",
        "/only/a",
        "/only/b",
    ]


def test_registration_leaves_existing_sources_unchanged(warehouse):
    existing_source = dict(
        id_config=7, source_name="Café", source_url="https://clips.example"
    )
    warehouse[CONFIG_LOG].append(
        make_df(CONFIG_LOG, [dict(**existing_source, schedule_time="old")])
    )
    names = ["CAFE", "cafe ", "CAFÉ ", "unreached"]
    runs = [
        make_attempt(n, source_name=name, schedule_time="new")
        for n, name in enumerate(names)
    ]
    runs[-1]["failed_step"] = "Connect Database"
    for _ in range(2):
        register_new_sources(warehouse, make_df(CRAWL_RUNS, runs))
    assert collect_sorted_rows(
        warehouse[CONFIG_LOG].read(), "id_config", "source_name", "schedule_time"
    ) == [
        (7, "Café", "old"),
        (8, "cafe ", "new"),
    ]
