"""Turns a raw corpus into tokenised training text.

    spark-submit corpus_pipeline.py DATA OUT

``DATA`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the full output
of the previous one and is materialised as Parquet in the checkpoint directory, so losing an
executor only recomputes part of one stage. A stage's output is deleted once the next stage
completes, so at most two are stored at a time. All stages but the last keep the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clipmill.llm.bpe import Vocabulary, encode_and_decode, resolve_vocabulary_path
from clipmill.llm.corpus import materialize_job, read_benchmark, read_documents
from clipmill.llm.decontamination import drop_contaminated
from clipmill.llm.language import filter_by_language_confidence, train_language_model
from clipmill.llm.near_duplicates import drop_near_duplicates
from clipmill.llm.personal_data import redact_personal_data
from clipmill.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Null, empty and letterless texts are dropped. Rows with a null ``lang`` are classified as usual.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and exact or near-duplicate texts, keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with type placeholders and recompute ``n_chars``. Keeps all rows."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ids and their decoded text. Null text yields no tokens."""
    return encode_and_decode(
        docs, Vocabulary(resolve_vocabulary_path()), readable=True
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Every stage accepts empty input."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        return materialize_job(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new Parquet folder for the tokenised documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
