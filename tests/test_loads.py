"""Tests for staging and warehouse loads. Files are synthetic, and some are deliberately corrupt."""

import json
import random

import pytest
from clipmill.plans.purge import purge_accounts
from clipmill.quality.domains import item_rules, quarantine_invalid_rows
from clipmill.schemas import (
    CONFIG_LOG,
    CONTROL_LOG,
    CRAWL_ITEMS,
    CREATORS,
    DIM_AUTHORS,
    DIM_DATE,
    DIM_VIDEOS,
    FACT_VIDEOS,
    STAGING_RAW,
)
from clipmill.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.damaged_json import make_corrupted_copies
from tests.support.inputs import at, make_df, item
from tests.support.stops import stopped_while_writing

NOVEMBER = "edge_run_30112025T070000Z.json"
DECEMBER = "edge_run_01122025T070000Z.json"


def make_scraped_json(*video_ids):
    return json.dumps(
        [{"id": video_id, "authorMeta": {"id": "10"}} for video_id in video_ids]
    )


SAMPLE_JSON_ARRAY = r'[{"a": [1, 2], "b": "x,\"],\\"}, null, "é,😂", [3, [4]], {}, 5]'
CORRUPTED_ARRAYS = sorted(
    make_corrupted_copies(SAMPLE_JSON_ARRAY, 1500)
    | {"[        ]", "[1,       ]", "[][]", "[,]"}
)


def test_interrupted_purge_resumes_with_video_ids_from_deleted_rows(spark, warehouse):
    facts = [dict(interaction_id=n, video_id=n, author_id=10 * n) for n in (1, 2)]
    warehouse[FACT_VIDEOS].append(make_df(FACT_VIDEOS, facts))
    warehouse[DIM_VIDEOS].append(
        make_df(DIM_VIDEOS, [dict(video_id=1), dict(video_id=2)])
    )
    accounts_df = spark.sql("SELECT '10' AS account")
    with stopped_while_writing(DIM_VIDEOS):
        purge_accounts(warehouse, accounts_df)
    purge_report_df = purge_accounts(warehouse, accounts_df)
    assert collect_sorted_rows(purge_report_df.dropna()) == [
        ("dim_videos", "1", "video")
    ]
    for spec in FACT_VIDEOS, DIM_VIDEOS:
        assert collect_sorted_rows(warehouse[spec].read(), "video_id") == [(2,)]
    assert len(warehouse[DIM_VIDEOS].dead_folders()) == 2


def test_keeps_valid_rows_and_quarantines_invalid_rows_with_all_reasons(
    spark, tmp_path
):
    items_df = make_df(CRAWL_ITEMS, [item(1), item(2, None, "x", digg_count=2**31)])
    valid_df, quarantined_df = quarantine_invalid_rows(
        items_df, item_rules(), str(tmp_path / "checked")
    )
    assert valid_df.collect() == items_df.filter("seq = 1").collect()
    assert collect_sorted_rows(quarantined_df, "seq", "reasons") == [
        (2, ["id_null", "author_id_not_bigint", "counter_not_int"])
    ]
