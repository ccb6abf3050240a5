"""Encode texts as blocks of word ids, using a vocabulary kept in a distributed table.

Ids start at 1 and are assigned by descending word count. This makes them compress well, and lets
any word's count be derived from its id and the list of distinct counts. A corpus of ``n`` tokens
has fewer than ``sqrt(2 n)`` distinct counts.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clipmill.llm.arrays import (
    GOLDEN_GAMMA,
    iter_bounded_slices,
    sizes_to_offsets,
    find_run_offsets,
)
from clipmill.llm.corpus import SLICE_BYTES, Batches, materialize_step, map_batches
from clipmill.llm.words import SPLIT_ON_WHITESPACE, hash_words
from clipmill.operators.lineage import temporary_table
from clipmill.session import parallelism

Rows = Iterator[dict]

# End-of-text token. Within a context, it marks the start of the text.
END = GOLDEN_GAMMA
# Id shared by all out-of-vocabulary words.
UNKNOWN_WORD_ID = 0
# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
ROW_BITS = 33
# Total uncompressed size in bytes, then bytes per value.
COMPRESSED_HEADER_FORMAT = "<QB"

# Passthrough columns, tokens per text, distinct word hashes, and each token's index into them.
BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["rows", "sizes", "words", "tokens"], pa.binary())
)
WORD_SHARD_SCHEMA = pa.schema(
    {"shard": pa.int64(), "words": pa.binary(), "ids": pa.binary()}
)
ROUTING_FIELDS = {"shard": pa.int64(), "block": pa.int64()}
WORD_REQUEST_SCHEMA = pa.schema(
    {**ROUTING_FIELDS, "places": pa.binary(), "words": pa.binary()}
)
WORD_RESPONSE_SCHEMA = pa.schema(
    {**ROUTING_FIELDS, "places": pa.binary(), "ids": pa.binary()}
)
ID_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int64(), **dict.fromkeys(["rows", "sizes", "ids"], pa.binary())}
)


class WordCounts(NamedTuple):
    """Distinct word counts in descending order, and the number of words with each count."""

    counts: np.ndarray
    sizes: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def types(self) -> int:
        return int(self.sizes.sum())

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's count. Most tokens have low ids, so those use a lookup table."""
        counts = np.append(0, self.counts)
        last_ids = sizes_to_offsets(self.sizes)
        common_counts = counts[np.searchsorted(last_ids, np.arange(len(ids) // 8 + 1))]
        word_counts = common_counts.take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= len(common_counts))
        word_counts[rare_idx] = counts[np.searchsorted(last_ids, ids[rare_idx])]
        return word_counts


class WordTable(NamedTuple):
    rows: DataFrame
    shards: int
    counts: WordCounts


def build_hashed_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Pack ``text`` into ``BLOCK_SCHEMA`` rows, with a ``block`` id stable once materialized."""
    blocks = map_batches(texts, partial(_hash_blocks, size=block_bytes), BLOCK_SCHEMA)
    return blocks.withColumn("block", monotonically_increasing_id())


def assign_word_ids(blocks: DataFrame, tokens_per_shard: int) -> WordTable:
    """Count each word in the materialized output of ``build_hashed_blocks`` and assign its id."""
    sort_cols = desc("count"), "word"
    ranked = (
        map_batches(
            blocks, _count_words, pa.schema({"word": pa.int64(), "count": pa.int64()})
        )
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .repartitionByRange(parallelism(blocks.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("place", monotonically_increasing_id())
    )
    with temporary_table(ranked) as words:
        histogram = (
            words.groupBy(shiftright("place", ROW_BITS), "count")
            .agg(count("*"))
            .toArrow()
        )
        partition_ids, counts, sizes = (
            column.to_numpy() for column in histogram.columns
        )
        first_ids = sizes_to_offsets(np.bincount(partition_ids, sizes)) + 1
        counts, inverse = np.unique(-counts, return_inverse=True)
        counts = WordCounts(-counts, np.bincount(inverse, sizes).astype(np.int64))
        shards = counts.tokens // tokens_per_shard + 1

        def pack_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("word")
            partition_idx, row_idx = divmod(rows["place"].to_numpy(), 1 << ROW_BITS)
            hashes = rows["word"].to_numpy().tobytes()
            ids = squeeze(first_ids[partition_idx] + row_idx)
            return pa.table(
                [rows["shard"][:1], [hashes], [ids]], schema=WORD_SHARD_SCHEMA
            )

        by_shard = words.withColumn("shard", pmod("word", lit(shards))).groupBy("shard")
        table = materialize_step(
            by_shard.applyInArrow(pack_shard, from_arrow_schema(WORD_SHARD_SCHEMA))
        )
    return WordTable(table, shards, counts)


def build_id_blocks(blocks: DataFrame, vocab: WordTable) -> DataFrame:
    """Convert the materialized output of ``build_hashed_blocks`` to ``ID_BLOCK_SCHEMA`` rows.

    Each block looks up its distinct words in the vocabulary shards.
    """
    build_requests = partial(_build_id_requests, vocab.shards)
    requests = map_rows(
        blocks.select("block", "words"), build_requests, WORD_REQUEST_SCHEMA
    )
    responses = map_groups(
        [vocab.rows, requests],
        ["shard", "block"],
        _lookup_word_ids,
        WORD_RESPONSE_SCHEMA,
    )
    return map_groups(
        [blocks.drop("words"), responses],
        ["block", "shard"],
        _apply_ids,
        ID_BLOCK_SCHEMA,
    )


def read_passthrough_columns(block: dict) -> pa.RecordBatch:
    """Deserialize a block's input columns other than ``text``."""
    return pa.ipc.open_stream(block["rows"]).read_next_batch()


def map_rows(
    rows: DataFrame, func: Callable[[dict], Rows], schema: pa.Schema
) -> DataFrame:
    """Flat-map each packed row to the packed rows that ``func`` yields."""

    def process_partition(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            yield from _to_record_batches(func(row), schema)

    return map_batches(rows, process_partition, schema)


def map_groups(
    dfs: list[DataFrame],
    sort_cols: list[str],
    func: Callable[[Rows], Rows],
    schema: pa.Schema,
) -> DataFrame:
    """Run ``stream_groups`` with a function that yields packed rows instead of batches."""
    return stream_groups(
        dfs, sort_cols, lambda rows: _to_record_batches(func(rows), schema), schema
    )


def stream_groups(
    dfs: list[DataFrame],
    sort_cols: list[str],
    func: Callable[[Rows], Batches],
    schema: pa.Schema,
) -> DataFrame:
    """Union ``dfs``, group by the first of ``sort_cols``, and stream each group to ``func``.

    Missing columns are filled with nulls, which sort first. Packed rows take more work than Spark
    estimates from their size, so they are explicitly repartitioned across all cores.
    """

    def process_partition(batches: Batches) -> Batches:
        for _, group in groupby(_iter_rows(batches), itemgetter(sort_cols[0])):
            yield from func(group)

    df, *other_dfs = dfs
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    df = df.repartition(
        parallelism(df.sparkSession), sort_cols[0]
    ).sortWithinPartitions(*sort_cols)
    return map_batches(df, process_partition, schema)


def squeeze(values: np.ndarray) -> bytes:
    """Flatten non-negative integers, byte-shuffle them by significance and compress with zstd."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    planes = (
        values.astype(f"<u{width}")
        .ravel()
        .view(np.uint8)
        .reshape(-1, width)
        .T.tobytes()
    )
    header = struct.pack(COMPRESSED_HEADER_FORMAT, len(planes), width)
    return header + pa.compress(planes, "zstd", asbytes=True)


def decompress_ints(data: bytes) -> np.ndarray:
    size, width = struct.unpack_from(COMPRESSED_HEADER_FORMAT, data)
    planes = pa.decompress(
        data[struct.calcsize(COMPRESSED_HEADER_FORMAT) :], size, "zstd", asbytes=True
    )
    values = np.stack(np.frombuffer(planes, np.uint8).reshape(width, -1), axis=1)
    return values.view(f"<u{width}").ravel().astype(np.int64)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with ``END`` after each text, and the token count of each text.

    Requires at least one text.
    """
    tokens, sizes = [], []
    for chunk in iter_bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        words, offsets = hash_words(texts[chunk], SPLIT_ON_WHITESPACE)
        tokens.append(np.insert(words, offsets[1:], END))
        sizes.append(np.diff(offsets) + 1)
    return np.concatenate(tokens).view(np.int64), np.concatenate(sizes)


def _iter_rows(batches: Batches) -> Rows:
    for batch in batches:
        yield from batch.to_pylist()


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _hash_blocks(batches: Batches, size: int) -> Batches:
    for batch in batches:
        for chunk in iter_bounded_slices(
            pc.binary_length(batch["text"]).to_numpy() + 1, size
        ):
            tokens, sizes = tokenize(batch["text"][chunk])
            tokens, words = pd.factorize(tokens)
            passthrough = batch[chunk].drop_columns("text")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, passthrough.schema) as writer:
                writer.write_batch(passthrough)
            values = (
                sink.getvalue().to_pybytes(),
                squeeze(sizes),
                words.tobytes(),
                squeeze(tokens),
            )
            yield pa.record_batch([[value] for value in values], schema=BLOCK_SCHEMA)


def _count_words(batches: Batches) -> Batches:
    for block in _iter_rows(batches):
        words = np.frombuffer(block["words"], np.int64)
        tokens = decompress_ints(block["tokens"])
        yield pa.record_batch({"word": words, "count": np.bincount(tokens)})


def _build_id_requests(shards: int, block: dict) -> Rows:
    words = np.frombuffer(block["words"], np.int64)
    indices = np.argsort(words % shards, kind="stable")
    words = words[indices]
    for start, end in pairwise(find_run_offsets(words % shards)):
        payload = {
            "words": words[start:end].tobytes(),
            "places": squeeze(indices[start:end]),
        }
        yield {"shard": words[start] % shards, "block": block["block"], **payload}


def _lookup_word_ids(rows: Rows) -> Rows:
    """Resolve one shard's lookup requests to word ids.

    The vocabulary row has a null ``block`` and sorts first. If it is missing, all requested words
    are unknown and no responses are emitted.
    """
    vocab_row = next(rows)
    if vocab_row["block"] is not None:
        return
    words = np.frombuffer(vocab_row["words"], np.int64)
    ids = decompress_ints(vocab_row["ids"])
    for request in rows:
        requested = np.frombuffer(request["words"], np.int64)
        indices = np.minimum(np.searchsorted(words, requested), len(words) - 1)
        yield {
            **request,
            "ids": squeeze(
                np.where(words[indices] == requested, ids[indices], UNKNOWN_WORD_ID)
            ),
        }


def _apply_ids(rows: Rows) -> Rows:
    block = next(rows)
    tokens = decompress_ints(block["tokens"])
    ids = np.full(tokens.max() + 1, UNKNOWN_WORD_ID)
    for response in rows:
        ids[decompress_ints(response["places"])] = decompress_ints(response["ids"])
    yield {**block, "ids": squeeze(ids[tokens])}
