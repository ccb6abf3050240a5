"""Test reports against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime

import pytest

from clipmill.definitions import discover_queries
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import START_TIME, at, make_attempt, item, write_tables

# ``START_TIME`` is 02:30 on this Sunday.
SUNDAY, MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (9, 10, 11, 12))
MIDNIGHT = at(hours=21.5)
JUST_BEFORE_MIDNIGHT = at(hours=21.5, seconds=-1)
START_EPOCH = 1_741_487_400


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *columns, **tables):
        return collect_sorted_rows(
            discover_queries()[name](spark, write_tables(tmp_path, tables)), *columns
        )

    return run_report


def facts(*rows):
    """Build fact rows from (video ID, time, plays[, extra columns]) tuples, with IDs from 1."""
    return [
        dict(
            interaction_id=n,
            video_id=video_id,
            created_at=time,
            play_count=plays,
            **dict(*extra),
        )
        for n, (video_id, time, plays, *extra) in enumerate(rows, 1)
    ]


def log(*rows):
    """Build log rows for source 1 from (status, time[, extra columns]) tuples, with IDs from 1."""
    return [
        {
            "id": n,
            "id_config": 1,
            "status": status,
            "extract_time": time,
            **dict(*extra),
        }
        for n, (status, time, *extra) in enumerate(rows, 1)
    ]


def tags(*names):
    return [{"name": name} for name in names]


def fans(count):
    return {"id": "10", "fans": count}


SNAPSHOTS = facts(
    (1, JUST_BEFORE_MIDNIGHT, 50),
    (1, JUST_BEFORE_MIDNIGHT, 10, dict(digg_count=4)),
    (1, MIDNIGHT, 40, dict(digg_count=3)),
    (1, at(days=2), -1),
    (1, at(days=3), 30, dict(digg_count=-1)),
    (None, START_TIME, 5),
    (1, None, 5),
)


def test_daily_gains_use_last_valid_snapshot_per_day(report):
    assert report("video_daily_gains", fact_videos=SNAPSHOTS) == [
        (1, SUNDAY, 10, None, None, None, None),
        (1, MONDAY, 40, 1, 30, -1, 30.0),
        (1, WEDNESDAY, 30, 2, -10, None, -5.0),
    ]


def test_daily_series_fills_missing_days(report):
    assert report("video_daily_series", fact_videos=SNAPSHOTS) == [
        (1, SUNDAY, True, 10, 0, 10.0),
        (1, MONDAY, True, 40, 0, 40.0),
        (1, TUESDAY, False, 40, 1, 35.0),
        (1, WEDNESDAY, True, 30, 0, 30.0),
    ]


def test_counter_regressions_compare_against_last_valid_value(report):
    assert report("counter_regressions", fact_videos=SNAPSHOTS) == [
        (2, "play_count", 1, 1, 50, 10, 50),
        (3, "digg_count", 1, 2, 4, 3, 4),
        (5, "play_count", 1, 3, 40, 30, 50),
    ]


def test_trending_requires_growth_and_breaks_ties_by_id(report):
    gains = {**dict.fromkeys(range(1, 12), 5), 12: 6, 13: 0}
    rows = facts(
        *((v, START_TIME, 0) for v in gains),
        *((v, MIDNIGHT, g) for v, g in gains.items()),
    )
    ranked = report("trending_videos_daily", "trend_rank", "video_id", fact_videos=rows)
    assert ranked == list(enumerate([12, *range(1, 10)], 1))


def test_engagement_rate_requires_valid_counters_in_latest_snapshot(report):
    counters = dict(digg_count=4, share_count=3, comment_count=2, collect_count=1)
    rows = facts(
        (1, START_TIME, 99),
        (1, START_TIME, 20, counters),
        (2, START_TIME, 0, counters),
        (3, START_TIME, 20, {**counters, "share_count": -1}),
    )
    columns = "video_id", "snapshots", "engagement_rate"
    rates = report("video_latest_engagement", *columns, fact_videos=rows)
    assert rates == [(1, 2, 0.5), (2, 1, None), (3, 1, None)]


def test_leaderboard_ranks_ties_equally_and_groups_null_categories(report):
    plays = [(1, 7, 2), (2, 7, 2), (3, 8, 4), (4, 9, 2), (5, 6, 0), (6, None, 50)]
    rows = facts(
        *((video, START_TIME, n, dict(author_id=author)) for video, author, n in plays)
    )
    authors = [dict(author_id=6, author_name="ann", author_category="food")]
    assert report("author_leaderboard", fact_videos=rows, dim_authors=authors) == [
        (6, "ann", "food", 1, 0, 5, 1, None),
        (7, None, None, 2, 4, 1, 1, 0.4),
        (8, None, None, 1, 4, 3, 1, 0.4),
        (9, None, None, 1, 2, 4, 3, 0.2),
    ]


def test_plays_at_fixed_age_are_interpolated_but_not_extrapolated(report):
    rows = facts((1, at(days=1), 7), (1, at(days=1), 100), (1, at(days=5), 60))
    videos = [dict(video_id=1, create_time=START_TIME)]
    assert report("plays_at_fixed_age", fact_videos=rows, dim_videos=videos) == [
        (1, 24, at(days=1), at(days=1), 100.0),
        (1, 72, at(days=1), at(days=5), 80.0),
    ]


def test_rolling_gains_span_seven_days_and_allow_null_author_baseline(report):
    author = dict(author_id=7)
    snapshots = [
        (1, at(days=day), plays, author)
        for day, plays in [(0, 10), (1, 15), (7, 12), (8, 20)]
    ]
    rows = facts(*snapshots, (2, START_TIME, 100), (2, at(days=7), 101, author))
    assert report("author_rolling_gains", fact_videos=rows) == [
        (7, SUNDAY, 0, 0, 1, 0),
        (7, MONDAY, 5, 5, 1, 0),
        (7, date(2025, 3, 16), -2, 3, 2, 0),
        (7, date(2025, 3, 17), 8, 6, 2, 5),
    ]


def test_cube_grain_distinguishes_null_values_from_subtotals(report):
    author = dict(author_id=7)
    authors = [dict(author_id=7, author_category="food")]
    rows = facts(
        (1, START_TIME, 10, author), (1, MIDNIGHT, 14, author), (2, START_TIME, 5)
    )
    assert report("category_weekday_cube", fact_videos=rows, dim_authors=authors) == [
        ("both", None, None, 1, 1, 0, 0),
        ("both", "food", None, 2, 1, 1, 4),
        ("category", None, None, 1, 1, 0, 0),
        ("category", "food", None, 2, 1, 1, 4),
        ("total", None, None, 3, 2, 1, 4),
        ("weekday", None, None, 3, 2, 1, 4),
    ]


def test_posting_profile_uses_local_time_and_inclusive_duration_buckets(report):
    local_midnight = at(hours=14.5)
    posts = [(local_midnight, duration) for duration in (1, 15, 15, 16, 60, 61)]
    posts += [(at(hours=14.5, seconds=-1), 0), (None, 9)]
    videos = [
        dict(video_id=n, create_time=time, duration=d)
        for n, (time, d) in enumerate(posts)
    ]
    rows = facts(
        *((n, MIDNIGHT, plays) for n, plays in enumerate([10, 15, 50, 1, 2, 3, 4, 5]))
    )
    assert report("posting_time_profile", fact_videos=rows, dim_videos=videos) == [
        (1, 0, "long", 1, 3.0, 3.0),
        (1, 0, "medium", 2, 1.5, 1.5),
        (1, 0, "short", 3, 25.0, 15.0),
        (7, 23, "unknown", 1, 4.0, 4.0),
    ]


def test_cohort_retention_includes_weeks_without_observations(report):
    observations = [
        (1, JUST_BEFORE_MIDNIGHT),
        (1, at(days=8)),
        (2, START_TIME),
        (2, START_TIME),
        (3, MIDNIGHT),
    ]
    rows = facts(*((video, time, None) for video, time in observations))
    assert report("video_cohort_retention", fact_videos=rows) == [
        (date(2025, 3, 3), 0, 2, 2, 1.0),
        (date(2025, 3, 3), 1, 2, 0, 0.0),
        (date(2025, 3, 3), 2, 2, 1, 0.5),
        (MONDAY, 0, 1, 1, 1.0),
        (MONDAY, 1, 1, 0, 0.0),
    ]


def test_outliers_require_minimum_plays_and_nonzero_category_deviation(report):
    # The first five have log2(likes) of 0, 1, 2, 3 and 10: median 2, median absolute deviation 1.
    videos = [(None, 1024, likes) for likes in (1, 2, 4, 8, 1024)]
    videos += [(None, 99, 99), (None, 500, 0), (7, 100, 1), (7, 100, 1), (7, 100, 90)]
    rows = facts(
        *(
            (video_id, START_TIME, plays, dict(author_id=author_id, digg_count=likes))
            for video_id, (author_id, plays, likes) in enumerate(videos)
        )
    )
    authors = [dict(author_id=7, author_category="food")]
    outliers = report("engagement_outliers", fact_videos=rows, dim_authors=authors)
    assert outliers == [(4, None, 1.0, pytest.approx(0.6745 * 8))]


def test_growth_curve_requires_three_nonconstant_daily_snapshots_after_posting(report):
    plays = {1: (9, 3, 12, 48), 2: (1, 5, 5, 5), 3: (1, 0, 2, 4)}
    rows = facts(
        *((v, at(days=d), n) for v in plays for d, n in zip((0, 1, 2, 4), plays[v]))
    )
    videos = [dict(video_id=video, create_time=START_TIME) for video in plays]
    curves = report("video_growth_curves", fact_videos=rows, dim_videos=videos)
    assert curves == [pytest.approx((1, 3, 2.0, 1.0, 48.0))]


TAGGED_ITEMS = [
    item(1, "9", hashtags=tags("gone"), play_count=99),
    item(2, "9", hashtags=tags("A", "a", "é", "", None), play_count=4),
    item(3, "10", "11", hashtags=tags("a", "É"), play_count=4),
    item(4, "11", None, hashtags=tags("a", "e"), play_count=-1),
    item(5, "12", text_content="#New#new #a😂", hashtags=None),
]


def test_hashtags_are_case_insensitive_and_accent_sensitive(report):
    assert report("hashtag_performance", crawl_items=TAGGED_ITEMS) == [
        ("a", 3, 2, 8, 0, 4.0, "10"),
        ("e", 1, 0, 0, 0, None, None),
        ("é", 2, 2, 8, 0, 4.0, "10"),
    ]


def test_hashtag_pairs_require_two_videos_and_lift_includes_untagged_videos(report):
    pairs = report("hashtag_pairs", crawl_items=TAGGED_ITEMS)
    assert pairs == [("a", "é", 2, 3, 2, pytest.approx(4 / 3))]


def test_finds_caption_tags_missing_from_hashtag_list(report):
    gaps = report("caption_tag_gaps", crawl_items=TAGGED_ITEMS)
    assert gaps == [("12", "a", 1, 0), ("12", "new", 2, 0)]


def test_hashtag_growth_compares_only_against_previous_calendar_week(report):
    fetches = [
        ("1", JUST_BEFORE_MIDNIGHT),
        ("1", MIDNIGHT),
        ("3", MIDNIGHT),
        ("1", at(days=15)),
    ]
    items = [
        item(n, v, fetched_at=t, hashtags=tags("A", "a"))
        for n, (v, t) in enumerate(fetches)
    ]
    assert report(
        "hashtag_weekly_trend", crawl_items=[*items, items[1], item(9, "2")]
    ) == [
        ("a", date(2025, 3, 3), 1, 0.5, 0, None, True),
        ("a", MONDAY, 2, 1.0, 1, 1.0, False),
        ("a", date(2025, 3, 24), 1, 1.0, 0, None, False),
    ]


def test_frequent_hashtag_sets_require_five_videos_and_include_subsets(report):
    tag_sets = [*["cBad"] * 4, "cBa", *[""] * 5]
    items = [item(n, str(n), hashtags=tags(*names)) for n, names in enumerate(tag_sets)]
    assert report("frequent_hashtag_sets", crawl_items=items) == [
        (list(names), len(names), 5, 0.5) for names in ("ab", "abc", "ac", "bc")
    ]


def test_sound_adoption_breaks_ties_lexicographically_and_first_week_is_half_open(
    report,
):
    def make_sound_item(seq, video_id, offset_seconds, author_id="10"):
        sound = dict(music_id="s", music_name=f"name {video_id}")
        create_time = START_EPOCH + offset_seconds
        return item(
            seq,
            video_id,
            author_id,
            music_meta=sound,
            create_time=create_time,
            play_count=2,
        )

    items = [
        make_sound_item(1, "9", 0),
        make_sound_item(2, "10", 0, "11"),
        make_sound_item(3, "3", 604_799),
        make_sound_item(4, "4", 604_800),
    ]
    items.append(item(5, "0", None, music_meta=dict(music_id="s"), play_count=-1))
    items.append(item(6, "6", music_meta=dict(music_id="")))
    adoption = report("sound_adoption", crawl_items=items)
    assert adoption == [("s", "name 10", 5, 2, 8, "10", "11", START_TIME, 3)]


def test_feature_usage_counts_distinct_videos_and_share_per_language(report):
    stickers = [{"sticker_id": name} for name in ("x", "x", "", None)]
    subtitled = dict(
        video_meta={"subtitle_links": [{"language": "x"}, None]}, play_count=4
    )
    items = [
        item(1, "1", text_language="vi", effect_stickers=stickers, **subtitled),
        item(2, "2", text_language="vi"),
        item(3, "3", effect_stickers=stickers, play_count=-1),
    ]
    assert report("effect_and_subtitle_usage", crawl_items=items) == [
        (None, "effect", "x", 1, 1.0, 0),
        ("vi", "effect", "x", 1, 0.5, 4),
        ("vi", "subtitle", "x", 1, 0.5, 4),
    ]


def test_location_rollup_sums_videos_and_counts_distinct_authors(report):
    def make_location_item(seq, location_id, city_code, plays):
        location = dict(location_id=location_id, city_code=city_code, country_code="VN")
        return item(seq, str(seq), location_meta=location, play_count=plays)

    items = [
        make_location_item(1, "p", "", 3),
        make_location_item(2, "q", None, -1),
        make_location_item(3, "", "HN", 9),
    ]
    assert report("location_rollup", crawl_items=items) == [
        ("city", "VN", "unknown", None, 2, 1, 3),
        ("country", "VN", None, None, 2, 1, 3),
        ("place", "VN", "unknown", "p", 1, 1, 3),
        ("place", "VN", "unknown", "q", 1, 1, 0),
        ("total", None, None, None, 2, 1, 3),
    ]


def test_ad_or_sponsored_videos_are_paid_and_like_rates_are_pooled(report):
    items = [
        item(1, "1", play_count=10, digg_count=1, is_ad=True),
        item(2, "2", play_count=30, digg_count=9, is_ad=False, is_sponsored=True),
        item(3, "3", play_count=8, digg_count=0),
        item(4, "4", play_count=0, digg_count=0),
        item(5, "5", play_count=5, digg_count=-1),
        item(6, "6", "11", play_count=4, digg_count=2, is_ad=True),
        item(7, "7", "12", play_count=4, digg_count=2),
    ]
    assert report("paid_vs_organic", crawl_items=items) == [
        ("10", 2, 1, 20.0, 8.0, 0.25, 0.0),
        ("11", 1, 0, 4.0, None, 0.5, None),
    ]


def test_follower_growth_weeks_start_on_monday(report):
    snapshots = [
        (JUST_BEFORE_MIDNIGHT, 0),
        (MIDNIGHT, 90),
        (MIDNIGHT, 40),
        (at(days=15), 30),
    ]
    items = [
        item(n, fetched_at=time, author_meta=fans(c))
        for n, (time, c) in enumerate(snapshots)
    ]
    items.append(item(9, fetched_at=at(days=16), author_meta=fans(-1)))
    assert report("follower_growth_weekly", crawl_items=items) == [
        ("10", date(2025, 3, 3), 0, None, None, None),
        ("10", MONDAY, 40, 1, 40, None),
        ("10", date(2025, 3, 24), 30, 2, -10, -0.25),
    ]


def test_follower_count_uses_latest_snapshot_at_or_before_posting(report):
    items = [
        item(1, "on time", create_time=START_EPOCH, play_count=10, author_meta=fans(9)),
        item(2, "too early", create_time=START_EPOCH - 1, author_meta=fans(4)),
        item(3, None, fetched_at=at(seconds=1), author_meta=fans(500)),
    ]
    columns = "video_id", "followers", "plays_per_follower"
    assert report("followers_at_posting", *columns, crawl_items=items) == [
        ("on time", 4, 2.5),
        ("too early", None, None),
    ]


def test_late_arrival_requires_strictly_older_event_time(report):
    times = [at(seconds=9), at(seconds=9), at(seconds=0.5)]
    items = [item(n, fetched_at=time, play_count=n) for n, time in enumerate(times)]
    assert report("late_sighting_audit", crawl_items=items * 2) == [
        ("1", 3, 1, 8, True, 2, 1)
    ]


def test_crawl_yield_counts_video_as_new_once_across_searches(report):
    search_fields = dict(search_hashtag={"name": "FYP"}, hashtags=tags("fyp"))
    items = [
        item(2, **search_fields),
        item(2, **search_fields),
        item(1),
        item(3, "2", **search_fields),
    ]
    assert report("crawl_yield", crawl_items=items) == [
        (None, SUNDAY, 1, 1, 1, 1, 1.0, 0),
        ("fyp", SUNDAY, 1, 2, 2, 1, 0.5, 2),
    ]


RUN_LOGS = log(
    ("FAILED", START_TIME, dict(file_name="Save File")),
    ("success", at(seconds=1)),
    ("FAILED", at(seconds=2.5), dict(file_name="Crawl")),
    ("SUCCESS", at(seconds=2.5), dict(total_record=0)),
    ("FAILED", MIDNIGHT),
    ("SUCCESS", None),
)


def test_outage_ends_only_on_exact_success_status(report):
    assert report("source_outages", control_log=RUN_LOGS) == [
        (1, 1, "Save File", START_TIME, at(seconds=2.5), 2, at(seconds=2.5), 2),
        (5, 1, None, MIDNIGHT, MIDNIGHT, 1, None, None),
    ]


def test_unrecognized_statuses_count_only_toward_total_runs(report):
    assert report("run_health_daily", control_log=RUN_LOGS) == [
        (1, SUNDAY, None, 4, 1, 2, 0.25, 0, 1, "Crawl"),
        (1, MONDAY, None, 1, 0, 1, 0.0, 0, 0, None),
    ]


def test_missed_crawl_days_use_crawler_timezone(report):
    before_midnight = at(hours=14.5, seconds=-1)
    local_midnight = at(hours=14.5)
    runs = log(
        ("SUCCESS", before_midnight), ("FAILED", local_midnight), (None, at(days=2))
    )
    sources = [
        dict(id_config=n, schedule_time="0 8 * * *", is_active=n == 1) for n in (1, 2)
    ]
    assert report("missed_crawl_days", control_log=runs, config_log=sources) == [
        (1, MONDAY, 1, SUNDAY),
        (1, TUESDAY, 1, SUNDAY),
    ]


def test_load_reconciliation_assigns_each_verdict(report):
    logged = [("a", 5), ("a", 1), ("b", None), ("c", 0), ("d", 1), ("e", 2), ("f", 0)]
    runs = log(
        *(
            ("SUCCESS", START_TIME, dict(file_name=name, total_record=n))
            for name, n in logged
        )
    )
    staged = [dict(id=n, file_path=f"/data/{name}") for n, name in enumerate("aefg")]
    tables = dict(control_log=runs, staging_raw=staged)
    verdicts = report("load_reconciliation", "file_name", "verdict", **tables)
    expected = "ok count_unknown ok not_staged short excess not_logged"
    assert [verdict for _, verdict in verdicts] == expected.split()


def test_recount_updates_only_successful_runs_with_mismatched_staged_counts(report):
    logged = [
        ("SUCCESS", "a", 5),
        ("SUCCESS", "b", 1),
        ("FAILED", "a", 5),
        ("SUCCESS", "c", None),
    ]
    runs = log(
        *(
            (status, START_TIME, dict(file_name=f, total_record=n))
            for status, f, n in logged
        )
    )
    staged = [dict(id=n, file_path=f"/data/{name}") for n, name in enumerate("aab")]
    assert report("run_log_recount", control_log=runs, staging_raw=staged) == [
        (1, 2, None, datetime(2026, 1, 1), True),
        (2, 1, None, None, False),
        (3, 5, None, None, False),
        (4, None, None, None, False),
    ]


def test_search_fulfilment_is_unknown_without_requested_count(report):
    requested_counts = [None, None, 1, 2, 0, 3]
    search_fields = dict(search_tags=["a", None, "a"])
    runs = [
        make_attempt(n, results_per_page=count, **search_fields)
        for n, count in enumerate(requested_counts)
    ]
    items = [
        item(n, attempt_id=n, search_hashtag={"name": "a"}) for n in (1, 2, 2, 3, 4)
    ]
    tables = dict(crawl_runs=runs, crawl_items=items)
    verdicts = report("search_fulfilment", "attempt_id", "verdict", **tables)
    assert [
        verdict for _, verdict in verdicts
    ] == "unknown unknown ok short excess empty".split()


def test_overwritten_runs_ignore_failed_attempts(report):
    runs = [make_attempt(n, finished_at=at(seconds=n / 4)) for n in (1, 2, 4)]
    runs.append(make_attempt(3, finished_at=START_TIME, failed_step="Crawl"))
    assert report(
        "overwritten_runs", crawl_runs=runs, crawl_items=[item(1), item(1), item(2)]
    ) == [(1, "/data/edge_run_09032025T023000Z.json", 2, 2)]


def test_source_lookup_ignores_case_and_accents_but_not_trailing_spaces(report):
    url = "https://clips.example"
    sources = [dict(id_config=n, source_name="Café", source_url=url) for n in (5, 3)]
    runs = [
        make_attempt(n, source_name=name)
        for n, name in enumerate(["CAFE", "CAFE", "Café "])
    ]
    assert report("source_lookup", crawl_runs=runs, config_log=sources) == [
        ("CAFE", url, 2, 3, 2),
        ("Café ", url, 1, None, 0),
    ]


def test_staging_backlog_includes_only_rows_with_processed_false(report):
    # One of these synthetic JSON documents is intentionally truncated.
    documents = [('{"id": "é"}', False), ('{"id"', False), ("{}", None), ("{}", True)]
    staged = [
        dict(
            id=n,
            device_id="edge",
            fetched_at=START_TIME,
            raw_json=raw_json,
            processed=processed,
        )
        for n, (raw_json, processed) in enumerate(documents, 1)
    ]
    assert report("staging_backlog", staging_raw=staged) == [
        ("edge", SUNDAY, 2, 17, 1, 1, 2)
    ]
