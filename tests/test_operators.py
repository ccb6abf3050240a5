"""Tests for the generic operators, compared with plain Python or Spark on skewed data."""

import random
import statistics
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clipmill.operators import ordered
from clipmill.operators.lineage import (
    materialize,
    materialize_and_measure,
    materialize_result,
    temporary_table,
)
from clipmill.operators.lookup import lookup_join, repeated_lookup
from clipmill.operators.merge import deduplicate_by_key, upsert, drop_existing_rows
from clipmill.operators.similarity import find_similar_sets
from clipmill.session import session_settings
from clipmill.sources import folders
from tests.support.compare import (
    largest_partition_share,
    physical_plan,
    collect_sorted_rows,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def readings():
    """Return (key, step, value) tuples with two hot keys (one null) and long runs of null values."""
    rng = random.Random(0)

    def generate_value(step):
        return None if 500 < step < 1500 or rng.random() < 0.3 else rng.randint(-9, 9)

    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(200)}"]),
            step,
            generate_value(step),
        )
        for step in range(2000)
    ]


@pytest.fixture
def rows(spark, readings):
    shuffled = random.Random(1).sample(readings, len(readings))
    return spark.createDataFrame(shuffled, "key string, step long, value long")


@pytest.fixture
def skewed(spark):
    return spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id % 5000) AS key", "id")


def test_scan_matches_sequential_pass_over_sorted_groups(any_size, rows, readings):
    value_col = col("value")
    result = ordered.scan(
        rows,
        ["key"],
        ["step"],
        previous=ordered.previous(value_col),
        following=ordered.following(col("step")),
        peak=ordered.max_before(value_col),
        so_far=ordered.sum_before(value_col),
        total=ordered.group_sum(value_col),
    ).collect()
    assert len(result) == len(readings)
    for row in result:
        current_key, current_step = row.key, row.step
        group = [(step, value) for key, step, value in readings if key == current_key]
        non_null_values = [value for _, value in group if value is not None]
        prior_values = [
            value for step, value in group if step < current_step and value is not None
        ]
        assert row.previous == (prior_values[-1] if prior_values else None)
        assert row.following == min(
            (step for step, _ in group if step > current_step), default=None
        )
        assert (row.peak, row.so_far) == (
            max(prior_values, default=None),
            sum(prior_values),
        )
        assert row.total == (sum(non_null_values) if non_null_values else None)


def test_scan_distributes_hot_key_across_partitions(spark, skewed):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        result_df = ordered.scan(
            skewed, ["key"], ["id"], so_far=ordered.sum_before(lit(1))
        )
        assert largest_partition_share(result_df) < 0.25


def test_rows_are_numbered_without_gaps(any_size, rows, readings):
    numbered_df = ordered.number_rows(rows, ["key", "step"], "number", after=2**40)
    expected = sorted(readings, key=lambda row: (row[0] or "", row[1]))
    assert collect_sorted_rows(numbered_df, "number", "step") == [
        (row_number, step)
        for row_number, (_, step, _) in enumerate(expected, 2**40 + 1)
    ]


@pytest.mark.parametrize("count", [0, 1, 17])
def test_surrogate_keys_start_at_one_in_an_empty_table(spark, count):
    new_df = spark.range(count).toDF("step")
    keyed_df = ordered.with_surrogate_keys(new_df, spark.range(0), "id", ["step"])
    assert collect_sorted_rows(keyed_df) == [(step, step + 1) for step in range(count)]


def test_exact_median(any_size, rows, readings):
    values_by_key = {}
    for key, _, value in readings:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    medians_df = ordered.exact_median(rows, ["key"], "value", "step", "median")
    assert dict(medians_df.collect()) == {
        k: statistics.median(v) for k, v in values_by_key.items()
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_matches_native_join(spark, any_size, rows, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), (None, 2), ("k7", 3)], "key string, name int"
    )
    joined_df = lookup_join(rows, {"key": lookup_df}, "step", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup_df, "key", how)
    )


def test_repeated_lookup_matches_native_joins(spark, any_size, rows):
    with repeated_lookup(rows, "key", "step") as join:
        for keys in (["hot", "k1"], ["k2"]):
            lookup_df = spark.createDataFrame(
                list(zip(keys, keys)), "key string, name string"
            )
            assert collect_sorted_rows(join(lookup_df)) == collect_sorted_rows(
                rows.join(lookup_df, "key")
            )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_huge, skewed):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        joined_df = lookup_join(
            skewed, {"key": spark.range(-1, 5000).toDF("key")}, spread_by="id"
        )
        assert largest_partition_share(joined_df) < 0.25


changes = st.lists(
    st.tuples(st.integers(0, 3), *[st.none() | st.integers(0, 2)] * 2), max_size=12
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(first=changes, second=changes)
def test_batch_upsert_matches_row_by_row_upsert(spark, first, second):
    expected = {}
    target_df = spark.createDataFrame([], "key int, fixed int, latest int")
    for batch in (first, second, second):
        for key, fixed, latest in batch:
            expected[key] = (key, expected.get(key, (key, fixed))[1], latest)
        numbered_rows = [(*row, step) for step, row in enumerate(batch)]
        batch_df = spark.createDataFrame(
            numbered_rows, "key int, fixed int, latest int, step int"
        )
        target_df = upsert(
            target_df,
            deduplicate_by_key(batch_df, ["key"], ["step"], ["fixed"]),
            ["key"],
            ["fixed"],
        )
    assert collect_sorted_rows(target_df) == sorted(expected.values())


def test_small_upsert_does_not_shuffle_large_target(spark):
    target_df = spark.range(1_000_000).selectExpr(
        "id", "'old' AS fixed", "'old' AS latest"
    )
    updates_df = spark.range(-1, 1).selectExpr(
        "id", "'new' AS fixed", "string(NULL) AS latest"
    )
    merged_df = upsert(target_df, updates_df, ["id"], ["fixed"])
    assert (
        "FullOuter" not in physical_plan(merged_df) and merged_df.count() == 1_000_001
    )
    first_rows = collect_sorted_rows(merged_df.filter("id < 2"))
    assert first_rows == [(-1, "new", None), (0, "old", None), (1, "old", "old")]


def test_drop_existing_rows_keeps_new_ids_in_sequence_gaps(spark):
    new_df = drop_existing_rows(spark.range(3, 8), spark.range(0, 7, 2), "id")
    assert collect_sorted_rows(new_df) == [(3,), (5,), (7,)]


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(4, 5)])
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, any_size, threshold, monkeypatch
):
    monkeypatch.setattr("clipmill.operators.similarity.SETS_PER_BUCKET", 10)
    rng = random.Random(0)
    sets = {
        set_id: {0, *(int(rng.expovariate(0.1)) for _ in range(rng.randrange(15)))}
        for set_id in range(150)
    }
    sets |= {150: set(range(1000)), 151: set(range(100, 1000))}
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    token_rows = [
        (set_id, token) for set_id, tokens in sets.items() for token in tokens
    ]
    pairs_df = find_similar_sets(
        spark.createDataFrame(token_rows, "set_id int, token int"), threshold
    )
    assert collect_sorted_rows(pairs_df, "set_a", "set_b", "shared") == expected


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, min_id, max_id = materialize_and_measure(
        spark.range(5), F.min("id"), F.max("id")
    )
    assert (min_id, max_id) == (0, 4)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_table_is_deleted_on_exit(spark):
    with temporary_table(spark.range(5)) as temp_df:
        assert temp_df.count() == 5
    assert not any(folders.exists(spark, path) for path in temp_df.inputFiles())


def test_nested_jobs_keep_only_final_result(spark, new_tables):
    def run_outer_job():
        inner_df = materialize_result(
            spark, lambda: materialize(spark.range(5)).filter("id > 1")
        )
        assert new_tables() == 1
        return materialize(inner_df).filter("id < 4")

    assert collect_sorted_rows(materialize_result(spark, run_outer_job)) == [(2,), (3,)]
    assert new_tables() == 1


def test_failed_job_deletes_intermediate_tables_from_its_own_thread_only(
    spark, new_tables
):
    other_thread_dfs = []

    def run_failing_job():
        materialize(spark.range(5))
        with ThreadPoolExecutor() as pool:
            other_thread_dfs.append(pool.submit(materialize, spark.range(2)).result())
        raise InterruptedError

    with pytest.raises(InterruptedError):
        materialize_result(spark, run_failing_job)
    assert new_tables() == 1 and other_thread_dfs[0].count() == 2
