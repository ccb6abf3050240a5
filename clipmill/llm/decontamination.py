"""Benchmark decontamination: find and drop documents that contain benchmark items.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Items are therefore partitioned by size, and for each partition the document is split
into windows no longer than those items. If a fraction ``t`` of an item's shingles occurs in the
document, contiguously or not, each hash function gives the item and some window the same minimum
with probability at least ``t / 2``. Each candidate is verified by its exact containment in the
whole document. Items shorter than a shingle are compared with document shingles of their own width.

Tasks index the benchmark in blocks of bounded size and write the indexes to shared storage. The
corpus is scanned once per block, and the search never shuffles or rewrites it.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    input_file_name,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from clipmill.llm.arrays import (
    mix,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    split_into_windows,
)
from clipmill.llm.corpus import (
    Batches,
    with_arrow_columns,
    digest,
    materialize_job,
    map_batches,
    sanitize_text,
    read_benchmark,
    read_documents,
    get_unused_column_name,
)
from clipmill.llm.words import (
    SHINGLE_WORDS,
    hash_normalized_words,
    hash_shingles_from_words,
    hash_shingles,
)
from clipmill.operators.lineage import materialize
from clipmill.operators.lookup import lookup_join
from clipmill.sources.file_tasks import Folder

MIN_CONTAINMENT = 0.8
# Maximum probability that candidate generation misses an item exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6
BLOCK_BYTES = 8 << 20
# Per-item overhead counted toward the block size, in addition to the text.
ITEM_BYTES = 200

INDEX_SCHEMA = pa.schema({"index": pa.binary()})


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each item found in a document.

    Containment is the fraction of the item's distinct shingles that occur anywhere in the document,
    regardless of document length, case and punctuation. The threshold is inclusive. An item shorter
    than a shingle matches if all its words appear consecutively. Null, empty and wordless texts
    match nothing, and an empty input table produces no rows.

    Duplicate items count once, while duplicate documents each produce their own rows. Null ids are
    reported as null, and columns other than the ids and ``text`` are ignored.
    """
    blocks = _BenchmarkBlocks(benchmark, min_containment, shingle_words, block_bytes)
    return blocks.matches(docs.select("doc_id", "text"), col("doc_id"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` matches, preserving all columns.

    A single-block benchmark is applied as a filter. With multiple blocks, each scan stores only the
    digests of matching texts, and a single lookup join then drops them all.
    """
    blocks = _BenchmarkBlocks(benchmark, min_containment, shingle_words, block_bytes)
    if blocks.count == 1:
        (index,), matches_col = blocks, get_unused_column_name(docs, "matches")
        return (
            index.with_matches(docs, matches_col)
            .where(size(matches_col) == 0)
            .drop(matches_col)
        )

    join_key = digest(sanitize_text("text")).alias("digest")
    contaminated_digests = materialize_job(
        docs.sparkSession,
        lambda: blocks.matches(docs, join_key).groupBy("digest").count(),
    )
    keyed_docs = docs.select(join_key, "doc_id", struct("*").alias("row"))
    return (
        lookup_join(keyed_docs, {"digest": contaminated_digests}, "doc_id")
        .where("count IS NULL")
        .select("row.*")
    )


class _BenchmarkBlocks:
    """Per-block benchmark indexes, built and stored by Spark tasks on demand."""

    def __init__(
        self, items: DataFrame, threshold: float, width: int, block_bytes: int
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the least containment must be above 0 and at most 1")
        self._items = items.select("item_id", sanitize_text("text").alias("text"))
        self._settings = threshold, width
        total_bytes = self._items.agg(F.sum(octet_length("text") + ITEM_BYTES)).first()[
            0
        ]
        self.count = math.ceil((total_bytes or 1) / block_bytes)

    def __iter__(self) -> Iterator[_StoredIndex]:
        block_id = pmod(xxhash64("item_id", "text"), lit(self.count)).cast("int")
        # One partition per block, so each index is written to its own single-row file.
        blocks = self._items.distinct().repartitionById(self.count, block_id)
        indexes = materialize(
            map_batches(
                blocks, partial(_build_block_index, *self._settings), INDEX_SCHEMA
            )
        )
        paths = [path for (path,) in indexes.select(input_file_name()).collect()]
        id_type = to_arrow_type(self._items.schema["item_id"].dataType)
        return (_StoredIndex(path, id_type) for path in paths or [None])

    def matches(self, docs: DataFrame, key: Column) -> DataFrame:
        """Return the document ``key``, ``item_id`` and ``containment`` for each match."""
        block_matches = []
        for index in self:
            pairs = index.with_matches(docs, "matches").select(key, inline("matches"))
            block_matches.append(materialize(pairs) if self.count > 1 else pairs)
        return reduce(DataFrame.union, block_matches)


def _build_block_index(threshold: float, width: int, batches: Batches) -> Batches:
    if item_batches := list(batches):
        index = ContainmentIndex(
            *pa.concat_batches(item_batches).columns, threshold, width
        )
        yield pa.record_batch([[cloudpickle.dumps(index)]], schema=INDEX_SCHEMA)


class _StoredIndex:
    """A block's index file, loaded lazily by each scan task. An empty benchmark has no file."""

    def __init__(self, path: str | None, id_type: pa.DataType) -> None:
        self._file, self._id_type = path, id_type

    def with_matches(self, docs: DataFrame, output_col: str) -> DataFrame:
        match_type = pa.struct({"item_id": self._id_type, "containment": pa.float64()})
        schema = pa.schema({output_col: pa.list_(match_type)})
        return with_arrow_columns(
            docs, sanitize_text("text"), schema, lambda texts: [self._search(texts)]
        )

    def _search(self, texts: pa.Array) -> list[list[tuple]]:
        return self._index.search(texts) if self._file else [[]] * len(texts)

    @cached_property
    def _index(self) -> ContainmentIndex:
        parent, _, name = self._file.rpartition("/")
        reader = pa.BufferReader(b"".join(Folder(parent).read(f"/{name}")))
        (serialized,) = pq.ParquetFile(reader).read(use_threads=False)["index"]
        return pickle.loads(serialized.as_py())


class ContainmentIndex:
    """A containment search index over benchmark items, with one sub-index per shingle width."""

    def __init__(
        self, ids: pa.Array, texts: pa.Array, threshold: float, width: int
    ) -> None:
        widths = np.minimum(np.diff(hash_normalized_words(texts)[1]), width)
        self._parts = [
            _SameWidthIndex(
                ids.filter(widths == item_width),
                texts.filter(widths == item_width),
                threshold,
                item_width,
            )
            for item_width in np.unique(widths[widths > 0]).tolist()
        ]

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the matching (item id, containment) pairs for each text."""
        words, offsets = hash_normalized_words(texts)
        matches = [[] for _ in range(len(texts))]
        for sub_index in self._parts:
            for row, row_matches in sub_index.search(words, offsets):
                matches[row] += row_matches
        return matches


class _SameWidthIndex:
    """MinHash signatures, partitioned by item size, and exact shingle sets for a single width."""

    def __init__(
        self, ids: pa.Array, texts: pa.Array, threshold: float, width: int
    ) -> None:
        self._ids = ids
        self._threshold = threshold
        self._width = width
        shingles, offsets = hash_shingles(texts, width)
        shingle_sets = [
            np.unique(shingles[start:end]) for start, end in pairwise(offsets)
        ]
        self._shingles = np.concatenate([shingles[:0], *shingle_sets])
        self._offsets = sizes_to_offsets(
            [len(shingle_set) for shingle_set in shingle_sets]
        )

        num_hashes = math.ceil(
            math.log(FALSE_NEGATIVE_RATE) / math.log(1 - threshold / 2)
        )
        if len(self._shingles) == len(shingle_sets):
            # A single shingle is always the minimum, so one hash function has no false negatives.
            num_hashes = 1
        self._multipliers = mix(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1

        # Partition by window size: the item's shingle count rounded down to a power of two.
        partitions = 2 ** (np.frexp(np.diff(self._offsets))[1] - 1)
        self._windows = np.unique(partitions).tolist()
        keys = self._signatures(self._shingles, self._offsets[:-1], partitions).ravel()
        order = np.argsort(keys)
        self._key_offsets = find_run_offsets(keys[order])
        self._keys = keys[order][self._key_offsets[:-1]]
        self._items_by_key = order % max(len(shingle_sets), 1)

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, list[tuple]]]:
        """Yield the row index and verified matches of each text that has candidates."""
        shingles, offsets = hash_shingles_from_words(words, offsets, self._width)
        rows, items = self._candidates(shingles, offsets)
        for start, end in pairwise(find_run_offsets(rows)):
            row, candidates = rows[start], items[start:end]
            scores = self._containment(
                candidates, shingles[offsets[row] : offsets[row + 1]]
            )
            is_match = scores >= self._threshold
            ids = self._ids.take(candidates[is_match]).to_pylist()
            yield row, list(zip(ids, scores[is_match].tolist()))

    def _signatures(
        self, shingles: np.ndarray, starts: np.ndarray, partition: np.ndarray | int
    ) -> np.ndarray:
        """Compute the MinHash signature of each segment, offset by its partition key."""
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in self._multipliers
        ]
        return np.stack(min_hashes) + np.asarray(partition, np.uint64)

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the sorted, distinct (text, item) index pairs that share a MinHash value."""
        pairs = [np.empty(0, np.int64)]
        for window_size in self._windows:
            starts, rows = split_into_windows(offsets, window_size)
            keys = self._key_index.get_indexer(
                self._signatures(shingles, starts, window_size).ravel()
            )
            hits = np.flatnonzero(keys >= 0)
            rows, keys = divmod(
                np.unique(rows[hits % max(len(rows), 1)] << 32 | keys[hits]), 2**32
            )
            sizes = self._key_offsets[keys + 1] - self._key_offsets[keys]
            items = self._items_by_key[concat_ranges(self._key_offsets[keys], sizes)]
            pairs.append(np.repeat(rows, sizes) << 32 | items)
        return divmod(np.unique(np.concatenate(pairs)), 2**32)

    def _containment(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        sizes = self._offsets[items + 1] - self._offsets[items]
        item_shingles = self._shingles[concat_ranges(self._offsets[items], sizes)]
        doc_shingles = np.sort(doc_shingles)
        is_present = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        return np.add.reduceat(is_present, sizes_to_offsets(sizes)[:-1]) / sizes

    @cached_property
    def _key_index(self) -> pd.Index:
        return pd.Index(self._keys)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their containment scores."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
