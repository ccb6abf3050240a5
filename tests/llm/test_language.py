"""Tests for language identification, evaluated on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from clipmill.llm.byte_network import WINDOW_SYMBOLS, ByteNetwork
from clipmill.llm.corpus import read_documents
from clipmill.llm.language import (
    document_languages,
    identify_language,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_only_adds_columns,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_ROWS = [
    (n, generate_text(30, n, language), language)
    for n in range(40)
    for language in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "lost"), (2, "123", "digits"), *EDGE_CASE_ROWS]
    return train_language_model(
        with_conflicting_columns(documents(LABELLED_ROWS + invalid_rows)), steps=100
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(*(w.astype(float) for w in ByteNetwork.initial(3, 2, rng)))
    windows = rng.integers(0, 257, (4, WINDOW_SYMBOLS))
    classes = np.array([0, 1, 2, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), classes]).mean()

    for weight, gradient in zip(network, network.gradients(windows, classes)):
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=weight.shape)
        delta *= (weight != 0) | (weight.ndim == 1)
        weight += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    masked = docs.withColumn("lang", when(held_out, "leaked").otherwise(col("lang")))
    masked.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_languages(spark, str(tmp_path)).join(docs, "doc_id")
    rows = rows.select(
        "lang", "lang_pred", "score", "held_out", held_out.alias("fold")
    ).collect()
    assert all(row.held_out == row.fold and 0 <= row.score <= 1 for row in rows)
    assert "leaked" not in {row.lang_pred for row in rows}
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.98


def test_prediction_uses_full_text_not_just_prefix(model):
    text = f"{generate_text(2_000, 1, 'north')} {generate_text(6_000, 2, 'south')} {'0 ' * 50_000}"
    languages, scores = model.predict(pa.array([text, text.upper()]))
    assert languages.to_pylist() == ["south"] * 2 and 0.6 < scores[0] == scores[1] < 0.8


def test_texts_without_letters_are_undetermined(model):
    languages, scores = model.predict(pa.array(["", " \n", "12 ?", "😂—", "ще"]))
    assert languages.to_pylist() == ["und"] * 4 + ["east"] and not scores[:4].any()


def test_drops_mixed_language_and_letterless_documents(model):
    monolingual = [
        (1, generate_text(50, 1, "north")),
        (None, generate_text(50, 2, "east")),
    ] * 2
    mixed_text = " ".join(generate_text(300, 3, language) for language in SYLLABLES)
    docs = with_conflicting_columns(
        documents([*monolingual, (3, mixed_text), (4, None), (5, "42")])
    )
    assert_only_adds_columns(
        filter_by_language_confidence(docs, model),
        with_conflicting_columns(documents(monolingual)),
    )


def test_training_sample_is_independent_of_row_order_and_duplicates():
    expected = train_language_model(
        documents(LABELLED_ROWS), sample_documents=30, steps=3
    )
    duplicated_docs = documents(
        LABELLED_ROWS[::-1] + LABELLED_ROWS[:1] * 200
    ).repartition(5)
    actual = train_language_model(duplicated_docs, sample_documents=30, steps=3)
    assert all(map(np.array_equal, expected.network, actual.network))


def test_handles_edge_cases_conflicting_columns_and_empty_input(model):
    docs = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    assert model.languages == sorted(SYLLABLES)
    assert_only_adds_columns(identify_language(docs, model), docs, "lang_pred", "score")
    predicted = [row.lang_pred for row in identify_language(docs, model).collect()]
    assert predicted[:7] == ["und"] * 4 + ["south"] * 3
    assert identify_language(make_numbered_documents(), model).collect() == []
    for labelled_rows, expected in ([], "und"), (LABELLED_ROWS[:1], "north"):
        languages, _ = train_language_model(documents(labelled_rows)).predict(
            pa.array(["abc"])
        )
        assert languages.to_pylist() == [expected]
