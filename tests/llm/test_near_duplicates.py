"""Tests for near-duplicate clustering against exact all-pairs similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clipmill.llm import near_duplicates
from clipmill.llm.components import EDGE_SCHEMA, find_connected_components
from clipmill.llm.near_duplicates import (
    BLOCK_BYTES,
    NODE_BYTES,
    drop_near_duplicates,
    duplicate_classes,
    cluster_near_duplicates,
)
from clipmill.llm.probminhash import (
    SimilarityBounds,
    WeightedSets,
    compute_signatures,
    similarity,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_only_adds_columns,
    documents,
    sort_rows,
    mutate_text,
    make_numbered_documents,
    generate_text,
    shingles_of,
    with_conflicting_columns,
)


def weights_of(text):
    return {
        shingle: 1 + math.log(n) for shingle, n in Counter(shingles_of(text)).items()
    }


def reference_probability_jaccard(x, y):
    if x.keys().isdisjoint(y.keys()):
        return 0
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(a / xi, b / yi) for (a, b), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_clusters(rows):
    weights = {text or "": weights_of(text) for _, text in rows}
    labels = {text: label for label, text in enumerate(weights)}
    for a, b in combinations(weights, 2):
        if (
            labels[a] != labels[b]
            and reference_probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
        ):
            labels = {
                text: labels[a] if label == labels[b] else label
                for text, label in labels.items()
            }
    ids_by_label = {label: [] for label in labels.values()}
    for doc_id, text in rows:
        ids_by_label[labels[text or ""]] += [] if doc_id is None else [doc_id]
    return sort_rows(
        (doc_id, min(ids_by_label[labels[text or ""]], default=None))
        for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def refrains():
    """Texts that repeat the same few lines with different frequencies."""
    rng = random.Random(0)
    lines = [generate_text(12, f"line {n}") for n in range(6)]
    return [" ".join(rng.choices(lines, k=rng.randrange(1, 40))) for _ in range(14)] + [
        "a"
    ]


def test_exact_similarity_matches_reference_and_respects_upper_bound(refrains):
    sets = WeightedSets.of_shingles(pa.array(refrains))
    bounds = SimilarityBounds(sets)
    for a, b in combinations(range(len(refrains)), 2):
        exact = similarity(sets.between(a, a + 1), sets.between(b, b + 1))
        assert exact == pytest.approx(
            reference_probability_jaccard(*map(weights_of, (refrains[a], refrains[b])))
        )
        assert exact <= bounds.of(a, np.array([b]))[0] + 1e-9


def test_signature_collision_rate_approximates_probability_jaccard():
    elements = np.tile(np.arange(1, 41, dtype=np.uint64) << np.uint64(20), 3)
    weights = np.concatenate([np.ones(40), np.tile([1.0, 9.0], 20), np.arange(1.0, 41)])
    sets = WeightedSets(elements, weights, np.array([0, 40, 80, 120]))
    signatures = compute_signatures(sets, 8_000)
    for a, b in combinations(range(3), 2):
        exact = similarity(sets.between(a, a + 1), sets.between(b, b + 1))
        assert exact < 0.8 and np.mean(signatures[a] == signatures[b]) == pytest.approx(
            exact, abs=0.025
        )
    assert np.array_equal(
        compute_signatures(sets.between(1, 2), 8_000)[0], signatures[1]
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, NODE_BYTES])
def test_clusters_match_brute_force_regardless_of_block_size(block_bytes):
    original = generate_text(120, "original")
    chain = [generate_text(100, "chain")]
    for step in range(12):
        chain.append(mutate_text(chain[-1], 2, step))
    variants = [mutate_text(original, 1 + n % 4, n) for n in range(40)]
    threshold_texts = [
        generate_text(44, "border"),
        generate_text(54, "border"),
        generate_text(35, "border"),
    ]
    texts = [
        *chain,
        *variants,
        *threshold_texts,
        *[variants[3]] * 30,
        variants[7].upper(),
        "!",
        "?",
        "A b",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "a, B", mutate_text(LONG_TEXT, 500, 0)][::-1]),
    ]
    rows = [
        row for row in rows if block_bytes == BLOCK_BYTES or len(row[1] or "") < 10_000
    ]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(documents(rows)), block_bytes=block_bytes
    )
    assert sort_rows(row[:2] for row in clusters_df.collect()) == brute_force_clusters(
        rows
    )


def test_pages_sharing_only_a_template_are_not_replicated_to_every_block(monkeypatch):
    def fail_on_replication(count):
        raise AssertionError(f"nodes were repeated for all {count}")

    monkeypatch.setattr(near_duplicates, "_each", fail_on_replication)
    pages = [
        f"{generate_text(100, 'template')} {generate_text(30, seed)}"
        for seed in range(200)
    ]
    cluster_rows = cluster_near_duplicates(
        make_numbered_documents(*pages), block_bytes=4 * NODE_BYTES
    ).collect()
    assert len({row.class_id for row in cluster_rows}) == len(pages)


def test_sample_corpus_clusters_match_brute_force(
    spark, as_if_huge, tiny_dir, sample_rows
):
    rows = duplicate_classes(spark, tiny_dir).collect()
    assert sort_rows(row[:2] for row in rows) == brute_force_clusters(sample_rows)
    assert all(row.is_representative == (row.doc_id == row.class_id) for row in rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(new_tables):
    text = generate_text(200, 1)
    other_text = generate_text(50, 2)
    expected_rows = [
        (3, mutate_text(text, 1, 0)),
        (7, other_text),
        (7, generate_text(50, 3)),
        (None, "alone"),
        (8, None),
    ]
    duplicate_rows = [(None, text), (5, text), (7, other_text), (9, "")]
    result_df = drop_near_duplicates(
        with_conflicting_columns(documents(duplicate_rows + expected_rows))
    )
    assert_only_adds_columns(
        result_df, with_conflicting_columns(documents(expected_rows))
    )
    assert new_tables() == 1


def test_empty_input_returns_no_clusters():
    assert cluster_near_duplicates(make_numbered_documents()).collect() == []


def test_finds_connected_components_with_edges_split_across_tasks(spark):
    node_ids = [n.to_bytes(2) for n in random.Random(0).sample(range(2**16), 400)]
    chain, star = node_ids[:250], node_ids[250:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), schema=EDGE_SCHEMA)
    )
    expected = [
        (node, min(component)) for component in (chain, star) for node in component
    ]
    assert sort_rows(
        find_connected_components(edges_df, links_per_task=150).collect()
    ) == sort_rows(expected)
