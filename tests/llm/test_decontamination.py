"""Tests for benchmark decontamination against exact all-pairs containment."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from clipmill.llm.corpus import read_benchmark
from clipmill.llm.decontamination import (
    ContainmentIndex,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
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
from tests.support.compare import physical_plan

BENCHMARK_ITEMS = [
    (n_words, generate_text(n_words, f"item {n_words}"))
    for n_words in (5, 7, 14, 29, 60, 300)
]


def benchmark(rows):
    return with_conflicting_columns(documents(rows)).withColumnRenamed(
        "doc_id", "item_id"
    )


def brute_force_overlaps(rows, items, threshold=0.8):
    item_shingles = [(item_id, set(shingles_of(text))) for item_id, text in set(items)]
    item_shingles = [
        (item_id, item, len(min(item))) for item_id, item in item_shingles if item
    ]
    widths = {width for *_, width in item_shingles}
    doc_shingles = [
        (doc_id, {w: set(shingles_of(text, w)) for w in widths})
        for doc_id, text in rows
    ]
    scores = (
        (d, i, len(item & doc[w]) / len(item))
        for d, doc in doc_shingles
        for i, item, w in item_shingles
    )
    return sort_rows(pair for pair in scores if pair[2] >= threshold)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_search_matches_brute_force_for_full_partial_and_split_items(threshold):
    rng = random.Random(0)
    items = [(n, generate_text(5 + n, f"item {n}")) for n in range(120)]
    texts = []
    for item_id, item in items * 3:
        words = mutate_text(item, rng.randrange(2), item_id).split()[rng.randrange(6) :]
        split_pos = rng.randrange(len(words) + 1)
        filler = generate_text(rng.randrange(400), len(texts))
        pieces = rng.choice(
            [[*words, filler], [*words[: split_pos + 4], filler, *words[split_pos:]]]
        )
        texts.append(" ".join([generate_text(rng.randrange(50), item_id), *pieces]))
    index = ContainmentIndex(*map(pa.array, zip(*items)), threshold, 5)
    results = index.search(pa.array(texts))
    actual = [(row, *match) for row, matches in enumerate(results) for match in matches]
    assert actual and sort_rows(actual) == brute_force_overlaps(
        enumerate(texts), items, threshold
    )


@pytest.mark.parametrize("block_bytes", [2_500, 8 << 20])
def test_edge_cases_match_brute_force_for_any_block_size(block_bytes):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[2],
        (None, BENCHMARK_ITEMS[3][1]),
        (1, None),
        (2, ""),
        (3, "Yes indeed"),
    ]
    contaminated = [
        (1, f"{LONG_TEXT} {BENCHMARK_ITEMS[0][1]}"),
        *[(2, BENCHMARK_ITEMS[3][1].upper().replace(" ", "!, “"))] * 2,
        (None, f"{BENCHMARK_ITEMS[4][1]}\n{BENCHMARK_ITEMS[5][1]}"),
        (3, " ".join(BENCHMARK_ITEMS[2][1].split()[:12])),
        (4, "yes, indeed"),
        (6, "yes indeed it is so"),
    ]
    clean = [
        *EDGE_CASE_ROWS,
        (5, " ".join(BENCHMARK_ITEMS[2][1].split()[:11])),
        (7, "yes it is so indeed"),
    ]
    docs = with_conflicting_columns(documents(contaminated + clean))
    matches = find_contamination(
        docs, benchmark(items), block_bytes=block_bytes
    ).collect()
    assert (
        sort_rows(matches) == brute_force_overlaps(contaminated + clean, items)
        and (3, 14, 0.8) in matches
    )
    clean_docs = drop_contaminated(docs, benchmark(items), block_bytes=block_bytes)
    assert_only_adds_columns(clean_docs, with_conflicting_columns(documents(clean)))


def test_items_shorter_than_a_shingle_are_found_inside_longer_documents():
    items = benchmark(
        [(1, "Owl"), (2, "red fox"), (3, "one two three"), (4, "a b c d")]
    )
    texts = ["x y z a b c d owl, OWL", "the red-fox: one two three!", "red fox"]
    near_misses = ["x y a b c", "d fox red", "fox owls one two and three"]
    matches = find_contamination(
        make_numbered_documents(*texts, *near_misses), items
    ).collect()
    assert sort_rows(matches) == [
        (0, 1, 1.0),
        (0, 4, 1.0),
        (1, 2, 1.0),
        (1, 3, 1.0),
        (2, 2, 1.0),
    ]


@pytest.mark.parametrize("block_bytes", [1_000, 8 << 20])
def test_benchmark_index_is_not_built_on_driver(block_bytes, monkeypatch):
    driver_pid = os.getpid()
    original_init = ContainmentIndex.__init__

    def guarded_init(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("the index was built outside a task")
        original_init(*args)

    monkeypatch.setattr(ContainmentIndex, "__init__", guarded_init)
    matches = find_contamination(
        documents(BENCHMARK_ITEMS), benchmark(BENCHMARK_ITEMS), block_bytes=block_bytes
    )
    assert sort_rows(matches.collect()) == brute_force_overlaps(
        BENCHMARK_ITEMS, BENCHMARK_ITEMS
    )


def test_multi_block_run_writes_no_text_and_leaves_one_table(
    as_if_huge, new_tables, monkeypatch
):
    written_columns = set()
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        original_write(writer, path)
        written_columns.update(pq.ParquetDataset(path).schema.names)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    duplicates = [(doc_id, BENCHMARK_ITEMS[3][1]) for doc_id in range(60)]
    docs = with_conflicting_columns(documents(duplicates + EDGE_CASE_ROWS)).coalesce(2)
    clean_docs = drop_contaminated(docs, benchmark(BENCHMARK_ITEMS), block_bytes=2_500)
    assert_only_adds_columns(
        clean_docs, with_conflicting_columns(documents(EDGE_CASE_ROWS))
    )
    assert (
        written_columns == {"index", "digest", "item_id", "containment", "count"}
        and new_tables() == 1
    )


def test_sample_corpus_is_searched_without_shuffle(spark, tiny_dir, sample_rows):
    result = benchmark_contamination(spark, tiny_dir)
    expected = brute_force_overlaps(
        sample_rows, read_benchmark(spark, tiny_dir).collect()
    )
    assert "Exchange" not in physical_plan(result)
    assert expected and sort_rows(result.collect()) == expected


def test_empty_input_returns_no_matches():
    assert (
        find_contamination(
            make_numbered_documents(), benchmark(BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_numbered_documents("a b c d e f", None), benchmark([])
        ).count()
        == 2
    )
