"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. At inference, each full text is
split into fixed-length windows, and the window predictions are weighted by letter count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from clipmill.llm.arrays import unpack, split_into_windows
from clipmill.llm.byte_network import (
    FILTERS_PER_WIDTH,
    WINDOW_BYTES,
    WINDOW_SYMBOLS,
    ByteNetwork,
    extract_windows,
)
from clipmill.llm.corpus import (
    with_arrow_columns,
    in_fold,
    sanitize_text,
    read_documents,
    get_unused_column_name,
)

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65
SAMPLE_DOCUMENTS = 8_000
EXCERPT_CHARS = 1_024
TRAINING_STEPS = 500
WINDOWS_PER_STEP = 64
# Fraction of training windows that are truncated to simulate short texts.
SHORT_WINDOW_SHARE = 0.5
MIN_WINDOW_BYTES = 6


class LanguageModel(NamedTuple):
    languages: list[str]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and confidence (its weighted vote share)."""
        labels = pa.array([UNDETERMINED, *self.languages])
        votes = np.zeros((len(texts), len(labels)))
        if self.languages:
            data, offsets = unpack(pc.utf8_lower(texts))
            starts, rows = split_into_windows(offsets, WINDOW_BYTES)
            is_letter = (data > 0x7F) | ((data >= ord("a")) & (data <= ord("z")))
            weights = np.add.reduceat(is_letter, starts, dtype=np.int16)
            weights *= np.asarray(pc.match_substring_regex(texts, r"\pL"))[rows]
            probs = self.network.probabilities(
                extract_windows(data, starts, offsets[rows + 1])
            )
            np.add.at(votes[:, 1:], rows, probs * weights[:, None])
        confidences = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        return labels.take(votes.argmax(axis=1)), confidences.round(4)


def train_language_model(
    labelled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    steps: int = TRAINING_STEPS,
    filters_per_width: int = FILTERS_PER_WIDTH,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns of ``labelled_docs``.

    Collects at most ``sample_documents`` distinct excerpts of up to ``EXCERPT_CHARS`` characters,
    roughly balanced across languages. Sampling is based on text hashes, so it is independent of
    row order, partitioning and other columns. Rows with a null language or no letters are skipped.
    If no rows remain, the model always predicts ``und``.

    Increase ``filters_per_width`` when training on many languages.
    """
    sample = _sample_excerpts(labelled_docs, sample_documents)
    languages, class_ids = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    data, offsets = unpack(pc.utf8_lower(sample["excerpt"]))
    rng = np.random.default_rng(0)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        rows = rng.integers(len(class_ids), size=WINDOWS_PER_STEP)
        is_short = rng.random(len(rows)) < SHORT_WINDOW_SHARE
        sizes = WINDOW_SYMBOLS * (MIN_WINDOW_BYTES / WINDOW_SYMBOLS) ** rng.random(
            len(rows)
        )
        sizes = np.where(is_short, sizes.astype(np.int64), WINDOW_SYMBOLS)
        row_starts = offsets[rows]
        row_ends = offsets[rows + 1]
        starts = rng.integers(
            row_starts, np.maximum(row_ends - sizes, row_starts), endpoint=True
        )
        chunks = [
            data[start:stop]
            for start, stop in zip(starts, np.minimum(starts + sizes, row_ends))
        ]
        ends = np.cumsum([len(chunk) for chunk in chunks])
        return (
            extract_windows(np.concatenate(chunks), np.append(0, ends[:-1]), ends),
            class_ids[rows],
        )

    network = ByteNetwork.initial(len(languages), filters_per_width, rng)
    network.fit(sample_batch, steps if len(languages) > 1 else 0)
    return LanguageModel(languages.tolist(), network)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    language: str = "lang_pred",
    score: str = "score",
) -> DataFrame:
    """Add the predicted ``language`` of each full text and a confidence ``score`` from 0 to 1.

    Null texts and texts with no letters get ``und`` with a score of 0. Ties go to the language
    that sorts first. Preserves all rows, including duplicates, and overwrites existing columns
    with the same names.
    """
    output_schema = pa.schema({language: pa.string(), score: pa.float64()})
    return with_arrow_columns(docs, sanitize_text(text), output_schema, model.predict)


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_confidence``."""
    language_col = get_unused_column_name(docs, "language")
    score_col = get_unused_column_name(docs, "score")
    return (
        identify_language(docs, model, language=language_col, score=score_col)
        .filter(
            (col(language_col) != UNDETERMINED) & (col(score_col) >= min_confidence)
        )
        .drop(language_col, score_col)
    )


def _sample_excerpts(labelled_docs: DataFrame, size: int) -> pa.Table:
    valid_df = labelled_docs.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    valid_df = valid_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text")
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct(text_hash))
        .limit(size + 1)
        .collect()
    )
    if len(lang_counts) > size:
        raise ValueError(f"a sample of {size} documents cannot hold all the languages")

    fractions = [
        lit(item)
        for lang, n in lang_counts
        for item in (lang, size / len(lang_counts) / max(n, 1))
    ]
    sample_fraction = create_map(*fractions)[col("lang")] if fractions else lit(0)
    start = 1 + pmod(text_hash, greatest(length("text") - EXCERPT_CHARS + 1, lit(1)))
    return (
        valid_df.filter(text_hash / 2.0**64 + 0.5 <= sample_fraction)
        .select(
            "lang", substring("text", start.cast("int"), EXCERPT_CHARS).alias("excerpt")
        )
        .distinct()
        .orderBy(xxhash64("excerpt"), "lang")
        .limit(size)
        .toArrow()
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 1, folds=3)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
