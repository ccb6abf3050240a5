"""Test sketch estimates against exact results."""

from bisect import bisect_left, bisect_right

from clipmill.sketches import distributions, membership, reach
from tests.support.compare import sql_rows

HASHTAG_USAGE_SQL = """
    WITH uses AS (
        SELECT *, unnest(list_distinct([lower(h.name) FOR h IN hashtags IF h.name != ''])) AS tag
        FROM crawl_items
    )
"""


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_hashtag_reach(spark, any_dir):
    estimates = {
        row.tag: row for row in reach.approx_hashtag_reach(spark, any_dir).collect()
    }
    exact = sql_rows(
        any_dir,
        f"""{HASHTAG_USAGE_SQL}
        SELECT tag, count(DISTINCT id), count(DISTINCT author_meta.id), max(fetched_at)
        FROM uses GROUP BY tag""",
    )
    assert len(estimates) == len(exact)
    for tag, video_count, author_count, last_seen in exact:
        row = estimates[tag]
        assert is_close(row.approx_videos, video_count) and is_close(
            row.approx_authors, author_count
        )
        assert row.last_seen == last_seen


def test_rolling_reach(spark, any_dir):
    estimates = sorted(reach.approx_rolling_reach(spark, any_dir).collect())
    exact = sql_rows(
        any_dir,
        """SELECT day, span, count(*), count(DISTINCT video_id), count(DISTINCT author_id)
        FROM (SELECT DISTINCT created_at::DATE AS day, unnest([1, 7, 28]) AS span FROM fact_videos)
        JOIN fact_videos ON created_at::DATE BETWEEN day - span + 1 AND day
        GROUP BY ALL ORDER BY ALL""",
    )
    for row, (*window_fields, video_count, author_count) in zip(
        estimates, exact, strict=True
    ):
        assert list(row[:3]) == window_fields
        assert is_close(row.approx_videos, video_count) and is_close(
            row.approx_authors, author_count
        )


def test_play_quantiles(spark, any_dir):
    sql = """SELECT date_key, list(play_count ORDER BY play_count) FROM fact_videos
        WHERE date_key IS NOT NULL AND play_count >= 0 GROUP BY date_key"""
    plays_by_day = dict(sql_rows(any_dir, sql))
    estimates = distributions.approx_play_quantiles(spark, any_dir).collect()
    assert len(estimates) == 3 * len(plays_by_day)
    for day, percentile, snapshot_count, estimate in estimates:
        plays = plays_by_day[day]
        min_rank = bisect_left(plays, estimate) + 1
        max_rank = bisect_right(plays, estimate)
        tolerance = 0.005 * len(plays) + 1
        assert snapshot_count == len(plays) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(plays) * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_hashtags(spark, any_dir):
    tag_counts = dict(
        sql_rows(
            any_dir, f"{HASHTAG_USAGE_SQL} SELECT tag, count(*) FROM uses GROUP BY tag"
        )
    )
    total = sum(tag_counts.values())
    estimates = distributions.approx_heavy_hashtags(spark, any_dir).collect()
    assert {row.tag for row in estimates} >= {
        tag for tag in tag_counts if tag_counts[tag] >= 0.005 * total
    }
    for tag, estimate, total_uses in estimates:
        assert total_uses == total and tag_counts[tag] >= 0.004 * total
        assert abs(estimate - tag_counts[tag]) <= 0.001 * total


def test_heavy_hashtags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END"
    items_df = spark.range(400_000).selectExpr(
        f"array(named_struct('name', {tag_expr})) AS hashtags"
    )
    ((tag, estimate, _),) = distributions.find_frequent_tags(
        items_df, share=0.005, error=0.001
    ).collect()
    assert tag == "heavy" and abs(estimate - 2_000) <= 400


def test_known_video_filter(spark, any_dir):
    results = sorted(membership.known_video_filter(spark, any_dir).collect())
    exact = sql_rows(
        any_dir,
        """SELECT TRY_CAST(id AS BIGINT) AS video, count(DISTINCT seq),
            bool_or(TRY_CAST(id AS BIGINT) IN (SELECT video_id FROM dim_videos))
        FROM crawl_items WHERE regexp_full_match(id, '[0-9]+') AND video IS NOT NULL
        GROUP BY video ORDER BY video""",
    )
    assert [row[:2] for row in results] == [row[:2] for row in exact]
    assert all(
        row.maybe_known for row, (*_, is_known) in zip(results, exact) if is_known
    )
    new_video_flags = [
        row.maybe_known for row, (*_, is_known) in zip(results, exact) if not is_known
    ]
    assert sum(new_video_flags) <= 0.02 * len(new_video_flags) + 3


def test_stored_bloom_filter_uses_at_most_four_bytes_per_id(spark, tmp_path):
    for count in (0, 500, 200_000):
        membership.write_bloom_filter(spark.range(count), str(tmp_path / str(count)))
        size_bytes = sum(
            path.stat().st_size for path in (tmp_path / str(count)).iterdir()
        )
        assert size_bytes <= 4 * count + 4_000
