"""Tests for repeated passage removal against a brute-force count of all byte windows."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from clipmill.llm.repeated_passages import (
    passage_removal_report,
    remove_repeated_passages,
)
from clipmill.llm.suffix_buckets import compute_bucket_pointers
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[start : start + length] for t in texts for start in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


def removed(docs_df, *args):
    rows = remove_repeated_passages(docs_df, *args).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), r.kept) for r in rows
    )


@pytest.mark.parametrize("depth", [1, 4, 7, 33, 200])
def test_bucket_pointers_rank_windows_lexicographically(depth):
    rng = random.Random(depth)
    text = b"".join(rng.choices([b"a" * 90, b"ab" * 70, b"\x00", b"\xff", b"b"], k=60))
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    pointers = compute_bucket_pointers(np.frombuffer(text, np.uint8), depth)[
        : len(windows)
    ]
    ranks = {window: rank for rank, window in enumerate(sorted(set(windows)))}
    assert np.unique(pointers, return_inverse=True)[1].tolist() == [
        ranks[w] for w in windows
    ]


def test_bucket_pointers_handle_input_too_long_for_packed_keys():
    data = np.random.default_rng(0).integers(256, size=2**21 + 9, dtype=np.uint8)
    data[-50:] = data[:50]
    pointers = compute_bucket_pointers(data, 50)[:-49]
    assert pointers[0] == pointers[-1] and len(np.unique(pointers)) == len(pointers) - 1


@pytest.mark.parametrize(
    "length, pile_bytes", [(2, 400), (13, 100), (48, 1 << 20), (48, 1)]
)
def test_matches_brute_force_across_window_lengths_and_partition_sizes(
    length, pile_bytes
):
    rng = random.Random(length)
    shared_passage = generate_text(25, "shared")
    fragments = [
        "a",
        "b",
        "é",
        "ab" * 30,
        shared_passage,
        shared_passage[:40],
        shared_passage[70:],
    ]
    texts = [
        "".join(rng.choices(fragments, [40, 40, 9, 1, 1, 1, 1], k=n)) for n in range(70)
    ]
    rows = [*enumerate(texts), (None, texts[60]), (3, texts[61]), (62, texts[62])]
    assert removed(documents(rows), length, pile_bytes) == sort_rows(
        brute_force(rows, length)
    )


def test_boundaries_overlaps_and_edge_case_rows_match_brute_force(as_if_huge):
    first, second, third = (
        generate_text(80, n).encode("ascii", "ignore").decode() for n in range(3)
    )
    texts = [
        *[first[:199], f"<{first[:199]}>"],
        *[second[:200], f"<{second[:200]}>"],
        *[third[:150], third[150:300], third[:300]],
        *["x" * 200, "y" * 201, "é" * 70_000, "abc" * 67],
        LONG_TEXT[-900:],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(50, "often")] * 2_001]
    assert removed(with_conflicting_columns(documents(rows))) == sort_rows(
        brute_force(rows, 200)
    )


def test_sample_corpus_report_matches_brute_force(spark, tiny_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(sample_rows, 200)
    ]
    assert sort_rows(passage_removal_report(spark, tiny_dir).collect()) == sort_rows(
        expected
    )


def test_handles_empty_input_and_texts_shorter_than_window():
    assert removed(make_numbered_documents()) == []
    assert removed(make_numbered_documents("short", "short")) == [
        (0, 5, [], b"short"),
        (1, 5, [], b"short"),
    ]
