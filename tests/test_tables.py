"""Test warehouse tables, the SQL catalog and relational tables."""

from pathlib import Path

import pytest
from clipmill.schemas import (
    CONTROL_LOG,
    CRAWL_ITEMS,
    DIM_VIDEOS,
    FACT_VIDEOS,
    LONG,
    STAGING_RAW,
    VIDEOS,
    TableSpec,
)
from clipmill.session import session_settings
from clipmill.sources.tables import read_distinct
from tests.support.compare import physical_plan, collect_sorted_rows, stored_bytes
from tests.support.inputs import START_TIME, make_df, item, write_tables
from tests.support.stops import stopped_while_writing

SCORES_SPEC = TableSpec(
    "scores", dict(id=LONG, first=LONG, last=LONG), ("id",), keep_first=("first",)
)


def scores(*rows):
    return make_df(
        SCORES_SPEC, [dict(id=key, first=value, last=value) for key, value in rows]
    )


def facts(*rows):
    return make_df(
        FACT_VIDEOS, [dict(interaction_id=key, date_key=day) for key, day in rows]
    )


def test_uncommitted_write_is_not_visible(warehouse):
    table = warehouse[SCORES_SPEC]
    table.append(scores((1, 1)))
    with stopped_while_writing(SCORES_SPEC):
        table.replace(scores((2, 2)), "second")
    assert collect_sorted_rows(table.read()) == [(1, 1, 1)]
    table.replace(scores((3, 3)), "second")
    assert collect_sorted_rows(table.read()) == [(3, 3, 3)]


def test_reads_have_snapshot_isolation(warehouse):
    table = warehouse[SCORES_SPEC]
    table.append(scores((1, 1)))
    snapshot_df = table.read()
    table.replace(scores((2, 2)))
    assert collect_sorted_rows(snapshot_df) == [(1, 1, 1)]


def test_labelled_write_is_idempotent(warehouse):
    for _ in range(2):
        warehouse[SCORES_SPEC].append(scores((1, 1)), "batch-1")
    assert warehouse[SCORES_SPEC].read().count() == 1


@pytest.mark.parametrize("compact_every", [1, 3, 9])
def test_compaction_preserves_upsert_results(spark, warehouse, compact_every):
    table = warehouse[SCORES_SPEC]
    batches = (
        [(1, None), (2, 5)],
        [(1, 7), (3, 1)],
        [(3, None)],
        [(2, 4)],
        [(4, 0), (1, 8)],
    )
    for batch_number, batch in enumerate(batches, 1):
        table.upsert(scores(*batch))
        if batch_number % compact_every == 0:
            table.compact()
    assert collect_sorted_rows(table.read()) == [
        (1, None, 8),
        (2, 5, 4),
        (3, 1, None),
        (4, 0, 0),
    ]
    assert collect_sorted_rows(table.read(keys=spark.range(3))) == [
        (1, None, 8),
        (2, 5, 4),
    ]
    assert collect_sorted_rows(table.keys().distinct()) == [(1,), (2,), (3,), (4,)]


def test_small_upserts_have_low_write_amplification(spark, warehouse):
    table = warehouse[DIM_VIDEOS]
    videos_df = spark.range(200_000).selectExpr(
        "id AS video_id", "md5(string(id)) AS text_content"
    )
    table.upsert(videos_df)
    initial_bytes = stored_bytes(table.path)
    for video_id in range(20):
        table.upsert(
            make_df(DIM_VIDEOS, [dict(video_id=video_id, text_content="edited")])
        )
    assert stored_bytes(table.path) - initial_bytes < 0.02 * initial_bytes
    assert table.read().filter("text_content = 'edited'").count() == 20


def test_replace_partitions_preserves_other_partitions_and_existing_files(warehouse):
    table = warehouse[FACT_VIDEOS]
    table.append(facts((1, 1), (2, 2), (3, None), (4, 3)))
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }
    table.replace_partitions(facts((5, 2), (6, None)))
    table.replace_partitions(facts())
    table.replace_partitions(facts((7, 2), (8, 3)))
    table.append(facts((9, 2)))
    rows = collect_sorted_rows(table.read(), "interaction_id", "date_key")
    assert rows == [(1, 1), (6, None), (7, 2), (8, 3), (9, 2)]
    assert initial_mtimes == {path: path.stat().st_mtime_ns for path in initial_mtimes}


def test_facts_are_partitioned_by_date_and_sorted_by_author(spark, warehouse):
    table = warehouse[FACT_VIDEOS]
    table.append(
        spark.range(90).selectExpr(
            "id AS interaction_id", "-id AS author_id", "id % 3 AS date_key"
        )
    )
    assert "PartitionFilters: [isnotnull(date_key" in physical_plan(
        table.read().filter("date_key = 1")
    )
    for path in table.read().inputFiles():
        author_ids = [row.author_id for row in spark.read.parquet(path).collect()]
        assert author_ids == sorted(author_ids)


def test_retention_keeps_versions_needed_for_job_recovery(warehouse):
    table = warehouse[SCORES_SPEC]
    for label in "abc":
        table.replace(scores((1, 1)), label)
    assert [folder[-1] for folder in table.superseded_folders()] == ["a"]
    table.compact()
    assert [folder[-1] for folder in table.superseded_folders()] == ["a", "b"]


def test_conform_defaults_missing_columns_and_preserves_nulls(spark):
    defaulted_row = STAGING_RAW.conform(spark.range(1)).first()
    assert defaulted_row.processed is False and defaulted_row.fetched_at > START_TIME
    null_row = STAGING_RAW.conform(make_df(STAGING_RAW, [dict(id=1)])).first()
    assert null_row.processed is None and null_row.fetched_at is None


@pytest.mark.parametrize(
    "broadcast_limit, shuffled", [("10m", True), ("4k", False), ("-1", True)]
)
def test_read_distinct_removes_duplicates(spark, tmp_path, broadcast_limit, shuffled):
    data_dir = write_tables(
        tmp_path, {"crawl_items": [item(1), item(2), *[item(3)] * 50, item(1)]}
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        items_df = read_distinct(spark, data_dir, CRAWL_ITEMS)
    assert collect_sorted_rows(items_df, "seq") == [(1,), (2,), (3,)]
    assert ("hashpartitioning" in physical_plan(items_df)) == shuffled
