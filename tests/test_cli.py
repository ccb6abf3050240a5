"""End-to-end CLI tests, from crawl attempts to a queryable warehouse."""

from pathlib import Path

import pytest

from clipmill.cli import main
from clipmill.schemas import CREATORS, FACT_VIDEOS, VIDEO_INTERACTIONS, VIDEOS
from clipmill.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import make_attempt, item, write_tables


def test_crawled_items_reach_every_layer(spark, warehouse, landing, tmp_path):
    items = [
        item(1, play_count=10),
        item(2, attempt_id=2, play_count=7),
        item(3, "2", "11"),
    ]
    tables = {
        "crawl_runs": [make_attempt(1), make_attempt(2)],
        "crawl_items": items + items[:1],
    }
    main(["crawl", warehouse.root, write_tables(tmp_path, tables), str(landing)])
    main(["run", warehouse.root, str(landing)])
    main(["compact", warehouse.root])
    main(["watch", warehouse.root, str(landing)])
    main(["run", warehouse.root, str(landing)])

    assert collect_sorted_rows(warehouse[CREATORS].read(), "name") == [
        ("name 2",),
        ("name 3",),
    ]
    latest = collect_sorted_rows(
        warehouse[VIDEO_INTERACTIONS].read(), "video_id", "play_count"
    )
    assert latest == [(1, 7), (2, None)]
    assert collect_sorted_rows(warehouse[FACT_VIDEOS].read(), "play_count") == [
        (None,),
        (7,),
        (10,),
    ]

    output_path = str(tmp_path / "out")
    main(
        [
            "sql",
            warehouse.root,
            "SELECT count_if(processed) AS n FROM staging_raw",
            "--out",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(3,)]


def test_chain_preserves_run_ids_and_all_tables_can_be_compacted(
    spark, warehouse, landing, tmp_path
):
    tables = {
        "crawl_runs": [make_attempt(1, run_id="r1")],
        "crawl_items": [item(1), item(2, "x")],
    }
    data_dir = write_tables(tmp_path, tables)
    for _ in range(2):
        main(["chain", warehouse.root, data_dir, str(landing), "--catalog", "chained"])
    main(["replay", warehouse.root, "2025-03-09", "2025-03-09"])
    main(["compact", warehouse.root, "--catalog", "chained"])

    staged_df = spark.table("chained_staging.staging_raw")
    assert collect_sorted_rows(staged_df, "id", "run_id", "processed") == [
        (1, "r1", True),
        (2, "r1", True),
    ]
    assert collect_sorted_rows(
        spark.table("chained_warehouse.fact_videos"), "interaction_id"
    ) == [(1,)]
    table_dirs = {
        marker.parents[1] for marker in Path(warehouse.root).glob("*/write=*/_SUCCESS")
    }
    assert all(
        "replace" in max(table_dir.glob("write=*")).name for table_dir in table_dirs
    )


def test_reimport_preserves_transformed_rows(spark, warehouse, tiny_dir):
    main(["import", warehouse.root, tiny_dir])
    main(["transform", warehouse.root])
    main(["import", warehouse.root, tiny_dir])
    assert (
        warehouse[VIDEOS].read().count() > read_table(spark, tiny_dir, VIDEOS).count()
    )


def test_queries_are_listed_and_run_by_name(spark, tiny_dir, capsys):
    main(["list"])
    main(["query", "run_health_daily", tiny_dir])
    stdout = capsys.readouterr().out
    assert "run_health_daily" in stdout and "success_rate" in stdout
    with pytest.raises(SystemExit, match="no query is named"):
        main(["query", "unknown", tiny_dir])
