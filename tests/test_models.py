"""Tests for the models: holdout accuracy, data leakage and sanity checks on edge-case tables."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from clipmill.models import categories, plays, recommendations, segments, topics
from clipmill.models.evaluation import MODEL_METRICS
from clipmill.schemas import COUNTERS, CRAWL_ITEMS, DIM_AUTHORS, DIM_VIDEOS, FACT_VIDEOS
from clipmill.sources.tables import read_table
from tests.support.compare import physical_plan, collect_sorted_rows, sql_rows
from tests.support.inputs import make_df, item


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def read_metrics(warehouse):
    return dict(collect_sorted_rows(warehouse[MODEL_METRICS].read(), "metric", "value"))


def test_category_model_beats_majority_baseline_without_label_leakage(
    spark, warehouse, large_dir
):
    authors_df, videos_df = (
        read_table(spark, large_dir, spec) for spec in (DIM_AUTHORS, DIM_VIDEOS)
    )
    scored_df = categories.predict_categories(warehouse, authors_df, videos_df)
    test_pdf = scored_df.where("split = 'test'").toPandas()
    accuracy = (test_pdf.predicted_category == test_pdf.known_category).mean()
    assert accuracy >= test_pdf.known_category.value_counts(normalize=True).max() + 0.2
    assert read_metrics(warehouse) == {"accuracy": pytest.approx(accuracy)}

    relabelled_df = authors_df.withColumn(
        "author_category", expr("IF(author_id % 5 = 0, 'changed', author_category)")
    )
    rescored_df = categories.predict_categories(warehouse, relabelled_df, videos_df)
    columns = ("author_id", "predicted_category")
    assert collect_sorted_rows(rescored_df, *columns) == collect_sorted_rows(
        scored_df, *columns
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_play_count_model_beats_training_mean_baseline(spark, request, tables):
    videos_pdf = plays.play_count_model(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    test_pdf = videos_pdf[videos_pdf.split == "test"]
    train_pdf = videos_pdf[videos_pdf.split == "train"]
    baseline_rmse = rms(test_pdf.log_plays - train_pdf.log_plays.mean())
    assert rms(test_pdf.log_plays - test_pdf.predicted_log_plays) <= 0.8 * baseline_rmse


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_forecasts_beat_last_value_baseline(spark, request, tables):
    videos_pdf = plays.video_play_forecast(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    actual_log_plays = np.log1p(videos_pdf.actual_plays)
    baseline_rmse = rms(actual_log_plays - np.log1p(videos_pdf.previous_plays))
    assert (
        rms(actual_log_plays - np.log1p(videos_pdf.predicted_plays))
        <= 0.8 * baseline_rmse
    )


def test_holdout_day_counters_do_not_leak_into_forecasts(spark, warehouse, sample_dir):
    facts_df = read_table(spark, sample_dir, FACT_VIDEOS).where("play_count >= 0")
    is_last_day = (
        "date(created_at) = max(date(created_at)) OVER (PARTITION BY video_id)"
    )
    altered_df = facts_df.withColumns(
        {c: expr(f"IF({is_last_day}, 5, {c})") for c in COUNTERS}
    )
    videos_df = read_table(spark, sample_dir, DIM_VIDEOS)
    original_forecasts, altered_forecasts = (
        dict(
            collect_sorted_rows(
                plays.forecast_plays(warehouse, df, videos_df),
                "video_id",
                "predicted_plays",
            )
        )
        for df in (facts_df, altered_df)
    )
    assert altered_forecasts == pytest.approx(original_forecasts)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_segments_converge_with_low_within_cluster_variance(spark, request, tables):
    authors_pdf = segments.author_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    log_features = np.log1p(authors_pdf[list(segments.FEATURE_COLUMNS)].to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = authors_pdf.segment.to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert np.square(points - centroids[labels]).sum() <= np.square(points).sum() / 2


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_recommendations_are_unseen_ranked_and_comparable_to_popularity_baseline(
    spark, warehouse, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train_tags = defaultdict(set)
    crawled_tags = defaultdict(set)
    recs = defaultdict(list)
    for author, tags in sql_rows(
        data_dir, "SELECT author_id, lower(hashtag_list) FROM dim_videos"
    ):
        if author is not None and (tag_names := set((tags or "").split(",")) - {""}):
            train_tags[author] |= tag_names
    sql = """SELECT author_meta.id, [lower(h.name) FOR h IN hashtags IF h.name != '']
        FROM crawl_items"""
    for author, tags in sql_rows(data_dir, sql):
        crawled_tags[author].update(tags or [])
    author_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(author_counts, key=lambda tag: (-author_counts[tag], tag))

    videos_df, items_df = (
        read_table(spark, data_dir, spec) for spec in (DIM_VIDEOS, CRAWL_ITEMS)
    )
    for row in sorted(
        recommendations.recommend_hashtags(warehouse, videos_df, items_df, 10).collect()
    ):
        recs[row.author_id].append(row)

    hits, baseline_hits = [], []
    for author, tags in train_tags.items():
        baseline_tags = [tag for tag in popular_tags if tag not in tags][:10]
        recommended_tags = {row.tag for row in recs[author]}
        scores = [row.score for row in recs[author]]
        assert [row.rec_rank for row in recs[author]] == list(
            range(1, len(baseline_tags) + 1)
        )
        assert (
            len(recommended_tags) == len(baseline_tags)
            and recommended_tags <= author_counts.keys() - tags
        )
        assert scores == sorted(scores, reverse=True)
        if adopted_tags := crawled_tags[str(author)] - tags:
            hits.append(bool(adopted_tags & recommended_tags))
            baseline_hits.append(bool(adopted_tags & set(baseline_tags)))
    assert sum(hits) >= 0.75 * sum(baseline_hits)
    assert read_metrics(warehouse) == pytest.approx(
        {"hit_rate": np.mean(hits), "baseline_hit_rate": np.mean(baseline_hits)}
    )


def test_topics_separate_captions_with_disjoint_vocabularies(warehouse):
    # Generate synthetic captions from two disjoint vocabularies.
    rng = random.Random(0)
    vocabularies = [[f"{stem}{n}" for n in range(30)] for stem in ("phở", "#ミケ")]
    captions = [" ".join(rng.sample(vocabularies[n % 2], 6)) for n in range(200)] + [
        None
    ]
    items = [
        item(seq, str(seq), text_content=text) for seq, text in enumerate(captions)
    ]
    mixtures = topics.compute_topic_mixtures(
        warehouse, make_df(CRAWL_ITEMS, items), topics=2
    ).collect()
    *captioned_rows, null_caption_row = sorted(
        mixtures, key=lambda row: int(row.video_id)
    )
    assert (null_caption_row.topic, null_caption_row.topic_mix) == (None, [0.5, 0.5])
    for index, row in enumerate(captioned_rows):
        assert set(row.topic_terms) <= set(vocabularies[index % 2])


def make_mixed_caption_items():
    # Each synthetic caption has up to three frequent words and one unique word.
    rng, frequent_words = random.Random(0), [f"word{n}" for n in range(8)] + [
        "#a",
        "#b",
    ]
    captions = (
        " ".join([*rng.sample(frequent_words, n % 4), f"own{n}"]) for n in range(60)
    )
    return make_df(
        CRAWL_ITEMS, (item(n, str(n), text_content=c) for n, c in enumerate(captions))
    )


def test_topic_iterations_do_not_shuffle_common_term_occurrences(
    warehouse, as_if_huge, monkeypatch
):
    plans, original_refit = [], topics._refitted

    def refit_spy(occurrences_df, count):
        plans.append(physical_plan(occurrences_df))
        return original_refit(occurrences_df, count)

    monkeypatch.setattr(topics, "_refitted", refit_spy)
    topics.compute_topic_mixtures(
        warehouse, make_mixed_caption_items(), topics=2, iterations=1
    )
    (plan,) = plans
    assert not re.search(r"Exchange hashpartitioning\(video_id.*\n.*weights", plan)


def test_topic_mixtures_do_not_depend_on_common_term_cutoff(
    warehouse, as_if_huge, monkeypatch
):
    def compute_mixtures():
        rows = topics.compute_topic_mixtures(
            warehouse, make_mixed_caption_items(), topics=2, iterations=2
        ).collect()
        return np.array([row.topic_mix for row in sorted(rows)])

    all_common_mixtures = compute_mixtures()
    monkeypatch.setattr(topics, "COMMON_ENTRIES", 5)
    assert len(all_common_mixtures) == 60 and compute_mixtures() == pytest.approx(
        all_common_mixtures, abs=1e-12
    )


def test_topics_align_with_author_categories_across_languages(spark, large_dir):
    dominant_topics = dict(
        collect_sorted_rows(
            topics.caption_topics(spark, large_dir), "video_id", "topic"
        )
    )
    labelled_rows = sql_rows(
        large_dir,
        """SELECT DISTINCT ON (id) id, author_category, text_language
        FROM crawl_items JOIN dim_authors ON author_id::VARCHAR = author_meta.id
        WHERE id IS NOT NULL AND author_category IS NOT NULL""",
    )
    categories_by_topic = defaultdict(Counter)
    languages_by_topic = defaultdict(Counter)
    for video_id, category, language in labelled_rows:
        categories_by_topic[dominant_topics[video_id]][category] += 1
        languages_by_topic[dominant_topics[video_id]][language] += 1

    def compute_purity(counts_by_topic):
        return sum(max(counts.values()) for counts in counts_by_topic.values()) / len(
            labelled_rows
        )

    assert compute_purity(categories_by_topic) >= 0.7
    assert compute_purity(languages_by_topic) <= 0.6


SANITY_CHECKS = {
    categories.author_category_model: (
        "predicted_category IS NOT NULL AND confidence BETWEEN 0 AND 1"
    ),
    plays.play_count_model: "abs(predicted_log_plays) < double('inf')",
    plays.video_play_forecast: "predicted_plays >= 0 AND predicted_plays < double('inf')",
    segments.author_segments: "segment BETWEEN 0 AND 5",
    recommendations.hashtag_recommendations: "abs(score) < double('inf')",
    topics.caption_topics: "abs(aggregate(topic_mix, 0D, (sum, share) -> sum + share) - 1) < 1e-9",
}


@pytest.mark.parametrize("query", SANITY_CHECKS, ids=lambda query: query.__name__)
def test_models_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, query):
    edge_case_df = query(spark, odd_dir)
    empty_df = query(spark, empty_dir)
    assert set(collect_sorted_rows(edge_case_df.selectExpr(SANITY_CHECKS[query]))) == {
        (True,)
    }
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
