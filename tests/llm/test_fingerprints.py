"""Tests for Merkle fingerprints against a pure-Python reference implementation."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from clipmill.llm.fingerprints import (
    compute_tree_similarity,
    locate_edits,
    with_fingerprints,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_only_adds_columns,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support.compare import physical_plan, collect_sorted_rows


def reference_root_hash(text):
    def digest(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(digest("paragraph", paragraph))
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "root", "".join(digest("section", "".join(part)) for part in sections if part)
    )


@pytest.fixture
def versions(spark):
    def make_versions(*rows):
        schema = pa.schema(
            {"doc_id": pa.int64(), "old": pa.string(), "new": pa.string()}
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return with_conflicting_columns(spark.createDataFrame(table))

    return make_versions


def test_root_hashes_match_reference_and_are_unique_per_text():
    texts = ["a\nb", "a\nb\n", "a\n\nb", "b\na", "ab", "\n", "x\n" * 100_000]
    rows = (
        with_fingerprints(documents([*EDGE_CASE_ROWS, *enumerate(texts)]))
        .drop("tree")
        .collect()
    )
    assert [row.fingerprint for row in rows] == [
        reference_root_hash(row.text) for row in rows
    ]
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )


def test_inserted_paragraph_changes_only_one_section_digest():
    rows = with_fingerprints(
        make_numbered_documents(LONG_TEXT, f"a new start\n{LONG_TEXT}")
    ).collect()
    before, after = ({section.digest for section in row.tree.sections} for row in rows)
    assert len(before) > 50 and len(after - before) == 1


def test_similarity_is_shared_length_ratio_and_one_only_for_identical_texts(versions):
    pairs = [
        (None, ""),
        ("a\nb", "b\na"),
        ("aaaaaa\nb", "aaaaaa\ncc"),
        ("a", "b"),
        ("", "\n"),
    ]
    trees = versions(*((n, *pair) for n, pair in enumerate(pairs)))
    trees = with_fingerprints(with_fingerprints(trees, "old"), "new", prefix="new_")
    scores = trees.select(
        compute_tree_similarity(col("tree"), col("new_tree"))
    ).collect()
    assert [score for (score,) in scores] == pytest.approx([1, 2 / 3, 0.6, 0, 0])


def test_locate_edits_reports_added_and_removed_paragraphs(versions):
    lines = LONG_TEXT.split("\n")
    edited = "\n".join(
        [*lines[:10], *lines[11:500], "rewritten", *lines[501:], "appended"]
    )
    rows = [
        (1, LONG_TEXT, edited),
        (2, "same", "same"),
        (3, "a\nb", "b\na"),
        (None, None, "x"),
    ]
    edits = locate_edits(versions(*rows, rows[0]), "old", "new")
    assert collect_sorted_rows(edits, "doc_id", "change", "paragraph") == [
        (None, "added", 0),
        (None, "removed", 0),
        (1, "added", 499),
        (1, "added", 899),
        (1, "removed", 10),
        (1, "removed", 500),
    ]


def test_plans_contain_no_python_udfs(versions):
    dfs = [
        with_fingerprints(make_numbered_documents("a")),
        locate_edits(versions((1, "a", "b")), "old", "new"),
    ]
    assert not re.search("Python|Pandas|Arrow", "".join(map(physical_plan, dfs)))


def test_handles_conflicting_columns_and_empty_input(versions):
    docs = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    assert_only_adds_columns(with_fingerprints(docs), docs, "tree", "fingerprint")
    assert with_fingerprints(make_numbered_documents()).collect() == []
    assert locate_edits(versions(), "old", "new").collect() == []
