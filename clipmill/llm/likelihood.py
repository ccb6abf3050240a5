"""Text likelihood scoring with a probabilistic suffix tree trained on a corpus.

The tree grows with the corpus, so its contexts and next-word counts are stored in a table, sharded
by each context's last word. Each shard tests and prunes its own contexts. To score a block of
texts, its distinct n-grams are shuffled to their shards and the scores are shuffled back. No task
holds more than one block or shard in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema

from clipmill.llm.arrays import sizes_to_offsets, find_run_offsets
from clipmill.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    materialize_job,
    materialize_step,
    in_fold,
    sanitize_text,
    read_documents,
)
from clipmill.llm.suffix_tree import (
    PACKED_LEVEL_COLUMNS,
    SuffixTree,
    distinct,
    merge_ngram_counts,
)
from clipmill.llm.token_blocks import (
    ROUTING_FIELDS,
    UNKNOWN_WORD_ID,
    Rows,
    WordTable,
    build_hashed_blocks,
    build_id_blocks,
    map_groups,
    map_rows,
    assign_word_ids,
    read_passthrough_columns,
    squeeze,
    stream_groups,
    decompress_ints,
)
from clipmill.operators.lineage import temporary_table
from clipmill.session import session_settings

MAX_DEPTH = 3
# The leave-one-out divergence test needs at least two observations per context.
MIN_COUNT = 2
MIN_DIVERGENCE = 0.01
BLOCK_BYTES = 8 << 20
TOKENS_PER_SHARD = 1_000_000

COUNT_SCHEMA = pa.schema(
    {"shard": pa.int64(), "grams": pa.binary(), "counts": pa.binary()}
)
# One row per shard and depth. For a skewed word split across shards, ``home`` is its first shard.
LEVEL_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["shard", "home", "depth", "n_contexts"], pa.int64()),
        "any_passed": pa.bool_(),
        **dict.fromkeys(PACKED_LEVEL_COLUMNS, pa.binary()),
    }
)
REQUEST_SCHEMA = pa.schema({**ROUTING_FIELDS, "grams": pa.binary()})
RESPONSE_SCHEMA = pa.schema({**ROUTING_FIELDS, "scores": pa.binary()})
SCORE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


class SuffixTreeModel(NamedTuple):
    tree: SuffixTree
    words: WordTable
    levels: DataFrame

    @property
    def train_tokens(self) -> int:
        return self.words.counts.tokens

    def count_contexts(self) -> int:
        """Return the number of retained contexts, including the empty context."""
        return 1 + self.levels.agg(zeroifnull(F.sum("n_contexts"))).first()[0]


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_count: int = MIN_COUNT,
    min_divergence: float = MIN_DIVERGENCE,
    block_bytes: int = BLOCK_BYTES,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> SuffixTreeModel:
    """Train a probabilistic suffix tree on all tokens in the ``text`` column of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Tokens are identified by 64-bit hashes. A context of up to ``max_depth`` words is retained if
    it precedes at least ``min_count`` tokens and its next-word distribution diverges from its
    parent's by ``min_divergence`` bits per token. Divergence is a leave-one-out estimate, so no
    token contributes to its own prediction. Suffixes of a retained context are also retained.

    Null and empty texts contribute only the end-of-text token, and rows are not deduplicated.
    Empty input produces a model with an empty vocabulary. ``block_bytes`` and ``tokens_per_shard``
    only control partitioning and do not affect the model.
    """
    if min_count < MIN_COUNT:
        raise ValueError(f"the least count must be {MIN_COUNT} or more")
    texts = docs.select(sanitize_text("text").alias("text"))
    with session_settings(
        docs.sparkSession, SHUFFLE_CLEANUP_CONF
    ), ExitStack() as stack:
        with temporary_table(build_hashed_blocks(texts, block_bytes)) as hashed_blocks:
            vocab = assign_word_ids(hashed_blocks, tokens_per_shard)
            blocks = stack.enter_context(
                temporary_table(build_id_blocks(hashed_blocks, vocab))
            )
        tree = SuffixTree(vocab.counts, max_depth, tokens_per_shard)
        skewed_counts = map_rows(
            blocks, partial(_count_skewed_words, tree), COUNT_SCHEMA
        )
        skewed_counts = map_groups(
            [skewed_counts],
            ["shard"],
            partial(_replicate_skewed_counts, tree),
            COUNT_SCHEMA,
        )
        ngram_counts = map_rows(blocks, partial(_count_ngrams, tree), COUNT_SCHEMA)
        train_shard = partial(_train_shard, tree, min_count, min_divergence)
        levels = materialize_step(
            map_groups(
                [ngram_counts, skewed_counts], ["shard"], train_shard, LEVEL_SCHEMA
            )
        )
    retained_shards = levels.where("any_passed").select("home")
    return SuffixTreeModel(
        tree, vocab, levels.join(broadcast(retained_shards), "home", "semi")
    )


def score_texts(
    docs: DataFrame, model: SuffixTreeModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each row, returning ``doc_id`` and the columns of ``SCORE_SCHEMA``.

    ``score`` is the log10 probability of the full text, with each token predicted from the longest
    retained suffix of its context. ``base_score`` uses only the root (unigram) distribution, and
    ``n_known`` counts in-vocabulary tokens. All out-of-vocabulary words share a single pseudocount
    at the root.

    Null and empty texts contain only the end-of-text token. IDs may be null or duplicated, and
    duplicate rows get identical scores. Empty input returns no rows. Only ``doc_id`` and ``text``
    are read.
    """
    tree = model.tree
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    hashed_blocks = build_hashed_blocks(texts, block_bytes)
    blocks = materialize_job(
        docs.sparkSession,
        lambda: build_id_blocks(materialize_step(hashed_blocks), model.words),
    )
    requests = map_rows(blocks, partial(_build_score_requests, tree), REQUEST_SCHEMA)
    sort_keys = ["shard", "block", "depth"]
    responses = map_groups(
        [model.levels, requests],
        sort_keys,
        partial(_score_requests, tree),
        RESPONSE_SCHEMA,
    )
    # Materialize the responses to free the requests before the blocks are shuffled.
    responses = materialize_step(responses)
    output_schema = pa.schema(
        [*to_arrow_schema(docs.select("doc_id").schema), *SCORE_SCHEMA]
    )
    return stream_groups(
        [blocks, responses],
        ["block", "shard"],
        partial(_aggregate_block_scores, tree),
        output_schema,
    )


def _extract_ngrams(tree: SuffixTree, block: dict) -> np.ndarray:
    return tree.grams(decompress_ints(block["ids"]), decompress_ints(block["sizes"]))


def _partition_ngrams(
    tree: SuffixTree, ngrams: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (shard ID, distinct n-grams, counts) in ascending shard order."""
    shards = tree.shards_of(ngrams)
    unique_indices, inverse_indices = distinct(ngrams, shards)
    shards = shards[unique_indices]
    counts = np.bincount(inverse_indices)
    for start, end in pairwise(find_run_offsets(shards)):
        yield shards[start], ngrams.take(unique_indices[start:end], axis=1), counts[
            start:end
        ]


def _serialize_counts(shard: int, ngrams: np.ndarray, counts: np.ndarray) -> dict:
    return {"shard": shard, "grams": squeeze(ngrams), "counts": squeeze(counts)}


def _merged(tree: SuffixTree, rows: Rows) -> tuple[np.ndarray, ...]:
    partial_counts = (
        (tree.unpack_grams(row["grams"]), decompress_ints(row["counts"]))
        for row in rows
    )
    return merge_ngram_counts(partial_counts, tree.tokens_per_shard)


def _count_ngrams(tree: SuffixTree, block: dict) -> Rows:
    """Count a block's n-grams, excluding those fully covered by ``_count_skewed_words``."""
    ngrams = _extract_ngrams(tree, block)
    ngrams = ngrams.compress(
        ~tree.is_spread(ngrams[1]) | (ngrams[2] != UNKNOWN_WORD_ID), axis=1
    )
    return (
        _serialize_counts(*partition) for partition in _partition_ngrams(tree, ngrams)
    )


def _count_skewed_words(tree: SuffixTree, block: dict) -> Rows:
    """Compute a block's next-word counts for each skewed word, keyed by that word's first shard."""
    ngrams = _extract_ngrams(tree, block)
    ngrams = ngrams.compress(tree.is_spread(ngrams[1]), axis=1)
    ngrams[2:] = UNKNOWN_WORD_ID
    return (
        _serialize_counts(*partition) for partition in _partition_ngrams(tree, ngrams)
    )


def _replicate_skewed_counts(tree: SuffixTree, rows: Rows) -> Rows:
    """Merge a skewed word's corpus-wide next-word counts and replicate them to all its shards."""
    ngrams, counts = _merged(tree, rows)
    shards = tree.shards_of_word(ngrams[1, 0])
    row = _serialize_counts(shards[0], ngrams, counts)
    return ({**row, "shard": shard} for shard in shards)


def _train_shard(
    tree: SuffixTree, min_count: int, min_divergence: float, rows: Rows
) -> Rows:
    first_row = next(rows)
    ngrams, counts = _merged(tree, chain([first_row], rows))
    levels, any_passed = tree.learn(ngrams, counts, min_count, min_divergence)
    shard, word_id = first_row["shard"], ngrams[1, 0]
    home_shard = tree.shards_of_word(word_id)[0] if tree.is_spread(word_id) else shard
    for depth, level in enumerate(levels, 1):
        n_contexts = len(level.contexts) if depth > 1 or shard == home_shard else 0
        keys = {"shard": shard, "home": home_shard, "depth": depth}
        yield {
            **keys,
            "n_contexts": n_contexts,
            "any_passed": any_passed,
            **tree.pack_level(level),
        }


def _score_requests(tree: SuffixTree, rows: Rows) -> Rows:
    """Compute the log10 probability of every n-gram in each request.

    The shard's tree levels, if any, arrive first as rows with a null ``block``.
    """
    levels = []
    for row in rows:
        if row["block"] is None:
            levels.append(tree.unpack_level(row))
        else:
            scores = np.log10(tree.predict(levels, tree.unpack_grams(row["grams"])))
            yield {**row, "scores": squeeze(scores.astype(np.float32).view(np.uint32))}


def _build_score_requests(tree: SuffixTree, block: dict) -> Rows:
    for shard, ngrams, _ in _partition_ngrams(tree, _extract_ngrams(tree, block)):
        yield {"shard": shard, "block": block["block"], "grams": squeeze(ngrams)}


def _aggregate_block_scores(tree: SuffixTree, rows: Rows) -> Batches:
    """Aggregate a block's n-gram scores by document.

    ``rows`` contains the block, followed by its responses in request order.
    """
    block = next(rows)
    scores = np.concatenate(
        [decompress_ints(response["scores"]).astype(np.uint32) for response in rows]
    )
    ngrams = _extract_ngrams(tree, block)
    sizes = decompress_ints(block["sizes"])
    _, inverse_indices = distinct(ngrams, tree.shards_of(ngrams))

    def sum_by_document(token_values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(token_values, sizes_to_offsets(sizes)[:-1], dtype=dtype)

    columns = [
        read_passthrough_columns(block)["doc_id"],
        sizes,
        sum_by_document(ngrams[0] != UNKNOWN_WORD_ID, np.int64),
        sum_by_document(np.log10(tree.root_chances(ngrams[0])), float),
        sum_by_document(scores.view(np.float32)[inverse_indices], float),
    ]
    yield pa.record_batch(columns, names=["doc_id", *SCORE_SCHEMA.names])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out a seventh of them from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold("doc_id", 2, folds=7)
    model = train_suffix_tree(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
