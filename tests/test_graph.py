"""Tests for the graph algorithms, using graphs with known results."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np

from clipmill.analytics.hashtags import hashtag_pairs
from clipmill.definitions import get_sql_definition
from clipmill.graph import algorithms
from clipmill.graph.themes import hashtag_communities, detect_tag_communities
from clipmill.schemas import CRAWL_ITEMS
from tests.support.compare import collect_sorted_rows, sql_rows
from tests.support.inputs import make_df, item


def make_edges_df(spark, edges):
    return spark.createDataFrame(list(edges), "source long, target long")


def to_component_sets(assignments):
    components = {}
    for node, component_id in assignments:
        components.setdefault(component_id, set()).add(node)
    return set(map(frozenset, components.values()))


def test_page_rank_matches_power_iteration(spark, any_size):
    edges = [(0, 1), (1, 0), (0, 2), (3, 2), (4, 2), (4, 0), (0, 5)]
    adjacency = np.zeros((6, 6))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(6, 1 / 6)
    for _ in range(3):
        expected = 0.15 / 6 + 0.85 * (expected / adjacency.sum(axis=1)) @ adjacency
    ranks = collect_sorted_rows(
        algorithms.page_rank(make_edges_df(spark, edges), iterations=3), "node", "rank"
    )
    np.testing.assert_allclose([rank for _, rank in ranks], expected, rtol=1e-12)


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = [
        *pairwise(range(2_000)),
        *((leaf, 5_000) for leaf in range(4_000, 5_000)),
        (-1, -2),
    ]
    components = algorithms.connected_components(make_edges_df(spark, edges)).collect()
    expected = (range(2_000), range(4_000, 5_001), (-1, -2))
    assert to_component_sets(components) == set(map(frozenset, expected))


def test_nearest_seeds_follow_directed_edges_through_cycles_and_long_paths(spark):
    edges = [(2, 10), (1, 10), (11, 1), (99, 1), *pairwise(range(10, 30))]
    nearest_df = algorithms.find_nearest_seeds(
        make_edges_df(spark, edges), spark.range(1, 4)
    )
    seed_rows = [(n, 0, n) for n in (1, 2, 3)]
    path_rows = [(n, n - 9, 1) for n in range(10, 30)]
    assert collect_sorted_rows(nearest_df) == seed_rows + path_rows


def test_hub_tag_does_not_merge_communities(spark):
    themes = [[f"{theme}{n}" for n in range(5)] for theme in ("food", "pets", "travel")]
    tag_lists = [[*tags, "fyp"] for theme in themes for tags in combinations(theme, 3)]
    items = [
        item(seq, str(seq), hashtags=[{"name": tag} for tag in tags])
        for seq, tags in enumerate(tag_lists)
    ]
    assignments = collect_sorted_rows(
        detect_tag_communities(make_df(CRAWL_ITEMS, items)), "tag", "community"
    )
    assert to_component_sets(assignments) == set(map(frozenset, [*themes, ["fyp"]]))


def test_every_hashtag_is_in_one_community_named_after_a_member(spark, any_dir):
    rows = hashtag_communities(spark, any_dir).collect()
    expected_tags = sql_rows(
        any_dir,
        """SELECT DISTINCT unnest([lower(h.name) FOR h IN hashtags IF h.name != ''])
        FROM (SELECT DISTINCT ON (id) * FROM crawl_items WHERE id IS NOT NULL
              ORDER BY fetched_at DESC, seq DESC)""",
    )
    assert sorted((row.tag,) for row in rows) == sorted(expected_tags)
    members_by_tag = {
        tag: members
        for members in to_component_sets(row[:2] for row in rows)
        for tag in members
    }
    for row in rows:
        assert row.community in members_by_tag[row.tag] and row.community_size == len(
            members_by_tag[row.tag]
        )


def test_communities_have_high_modularity_and_few_singletons(spark, large_dir):
    community_by_tag = dict(
        collect_sorted_rows(hashtag_communities(spark, large_dir), "tag", "community")
    )
    edges = [row[:3] for row in sql_rows(large_dir, get_sql_definition(hashtag_pairs))]
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = 0
    volumes = Counter()
    for a, b, weight in edges:
        internal_weight += weight * (community_by_tag[a] == community_by_tag[b])
        volumes[community_by_tag[a]] += weight
        volumes[community_by_tag[b]] += weight
    modularity = internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )
    assert modularity >= 0.28
    assert list(Counter(community_by_tag.values()).values()).count(1) < 0.1 * len(
        community_by_tag
    )
