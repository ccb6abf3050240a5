"""Tests for physical plan properties that matter only at scale and do not affect query results."""

import re

import pytest

from clipmill.definitions import discover_queries
from clipmill.schemas import STAGING_RAW
from tests.support.compare import physical_plan

QUERIES = discover_queries()
# Together, these jobs cover every operator that the report queries don't use.
JOBS = ["mention_components", "hashtag_recommendations", "caption_topics"]
REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("analytics", "monitoring", "quality")
]


@pytest.fixture
def written(spark, monkeypatch):
    """Capture every DataFrame the test writes, whether as an intermediate result or to a table."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


@pytest.mark.parametrize("name", REPORT_QUERIES + JOBS)
def test_plans_have_no_cross_join_row_udf_or_global_window(
    spark, as_if_huge, tiny_dir, written, name
):
    result_df = QUERIES[name](spark, tiny_dir)
    for plan in map(physical_plan, [*written, result_df]):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert not re.search(
            r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
        )


@pytest.mark.parametrize("name", ["trending_videos_daily"])
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, tiny_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(QUERIES[name](spark, tiny_dir))
    )


def test_unused_nested_fields_are_pruned(spark, tiny_dir):
    plan = physical_plan(QUERIES["follower_growth_weekly"](spark, tiny_dir))
    assert (
        "author_meta:struct<id:string,fans:bigint>" in plan and "hashtags" not in plan
    )
