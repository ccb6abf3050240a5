"""Tests for the corpus pipeline. All test documents and their PII are synthetic."""

import pytest

import corpus_pipeline
from clipmill.llm.corpus import read_documents
from clipmill.operators.lineage import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    mutate_text,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_ROWS = [
    (n, generate_text(120, n, lang), lang)
    for n, lang in enumerate(["north", "south"] * 9)
]
DIRTY_ROWS = [
    (100, None, "south"),
    (101, "1234 5678", "south"),
    (102, CLEAN_ROWS[0][1], None),
    (103, mutate_text(CLEAN_ROWS[1][1], 1, 0), "south"),
    (104, f"{generate_text(300, 'host')} {BENCHMARK_ITEM}", "south"),
    (105, f"{generate_text(90, 'writer')} ana@mail.example", "south"),
]


@pytest.fixture
def data_dir(corpus_dir, tmp_path):
    benchmark_df = make_numbered_documents(BENCHMARK_ITEM, None).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return corpus_dir


def test_each_stage_affects_only_its_target_rows(spark, data_dir):
    input_dir = data_dir(CLEAN_ROWS + DIRTY_ROWS)
    docs_df = read_documents(spark, input_dir)
    columns = docs_df.columns
    remaining_ids = {row[0] for row in CLEAN_ROWS + DIRTY_ROWS}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        texts = {row.doc_id: row.text for row in docs_df.collect()}
        dropped_by_stage[name], remaining_ids = sorted(
            remaining_ids - texts.keys()
        ), set(texts)
        assert docs_df.columns == columns

    assert list(dropped_by_stage.values()) == [[100, 101], [102, 103], [104], []]
    assert texts == {
        **{n: text for n, text, _ in CLEAN_ROWS},
        105: f"{generate_text(90, 'writer')} <EMAIL>",
    }
    assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_output_tokens_decode_to_retained_texts(spark, data_dir, new_tables):
    rows = corpus_pipeline.run(spark, data_dir(CLEAN_ROWS + DIRTY_ROWS[:5])).collect()
    assert sort_rows((r.doc_id, r.decoded) for r in rows) == sort_rows(
        (doc_id, f"{text} ") for doc_id, text, _ in CLEAN_ROWS
    )
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in rows)
    assert new_tables() == 1


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", 7),
        ("near_dedup", 9),
        ("decontamination", 12),
        ("pii", 12),
        ("bpe", 12),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    input_dir = data_dir([])
    edge_case_df = with_conflicting_columns(
        documents((*row, "south" if row[0] else None) for row in EDGE_CASE_ROWS)
    )
    assert len(stage(spark, edge_case_df.coalesce(2), input_dir).collect()) == kept
    assert stage(spark, read_documents(spark, input_dir), input_dir).collect() == []
