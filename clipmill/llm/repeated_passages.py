"""Exact substring deduplication: remove every passage that occurs more than once in the corpus.

A single suffix array would be many times the size of the corpus, so it is built in partitions:

1. Assign each window of ``min_bytes`` an anchor that identical windows share. Only the anchors are
   shuffled, and most text is ruled out here because its anchor is unique.
2. Partition the text segments around the remaining anchors by anchor (the ``pile`` column).
   Bucket-pointer refinement sorts each partition's suffixes, and windows in the same bucket are
   duplicates.
3. Salt frequent anchors across multiple partitions. Each of those also emits one digest per bucket
   (the ``witness`` column), and matching digests identify duplicates across partitions.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from clipmill.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    unpack,
)
from clipmill.llm.corpus import (
    Batches,
    materialize_job,
    materialize_step,
    map_batches,
    read_documents,
    rebatch_by_group,
)
from clipmill.llm.suffix_buckets import (
    Segments,
    split_into_anchored_segments,
    compute_bucket_pointers,
)
from clipmill.operators.lookup import lookup_join
from clipmill.session import parallelism

MIN_BYTES = 200
PARTITION_BYTES = 400 << 10
# Small partitions are batched for sorting, up to this size.
SORT_BYTES = 96 << 10
# Duplicate rows are restored in chunks of this size, so no array needs an element for every copy.
COPIES_PER_ARRAY = 1_000

SEGMENT_FIELDS = {
    "start": pa.int32(),
    "size": pa.int32(),
    "anchor": pa.int64(),
    "sightings": pa.int32(),
}
SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
REMOVAL_RESULT_FIELDS = {
    "n_bytes": pa.int64(),
    "removed": pa.list_(pa.struct(SPAN_FIELDS)),
    "kept": pa.binary(),
}


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for every row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also occurs at another
    position in the same or any other text, even if the occurrences overlap. Substrings never cross
    texts and are matched against the original input, and all occurrences are removed. Spans are
    maximal, with ``end`` exclusive. They may split a multibyte character, so ``kept`` is binary.

    Null texts are treated as empty, and texts are never truncated. Ids may be null or non-unique,
    and duplicate rows count as repeats of each other. Empty input returns no rows. Only
    ``doc_id`` and ``text`` are read.
    """
    data = coalesce(col("text").cast("binary"), lit(b""))
    key = struct("doc_id", xxhash64(data).alias("text_hash"))
    # A materialized key has nullable fields, and casting in the join would cost another shuffle.
    key_type = docs.select(key).schema[0].dataType.toNullable()
    keyed_docs = docs.select(key.cast(key_type).alias("key"), data.alias("data"))
    key_field = {"key": to_arrow_type(key_type)}
    # Both joins below use all of these columns, so Spark shuffles the texts only once.
    texts = keyed_docs.groupBy("key").agg(
        first("data").alias("data"), count("*").alias("copies")
    )

    segment_fn = partial(_find_segments, length=min_bytes)
    segments = map_batches(
        keyed_docs, segment_fn, pa.schema(key_field | SEGMENT_FIELDS)
    )
    segments_per_partition = max(partition_bytes // (2 * min_bytes), 1)
    candidates = materialize_job(
        docs.sparkSession,
        partial(_find_candidate_segments, segments, segments_per_partition),
    )
    partition_key = xxhash64("anchor", pmod(xxhash64("key", "start"), "piles"))
    partitioned = (
        texts.join(candidates, "key")
        .select("key", "data", "copies", inline("stretches"))
        .withColumns(
            {"pile": partition_key, "data": expr("substring(data, start + 1, size)")}
        )
        .selectExpr(
            "pile",
            "key",
            "start",
            "data",
            "copies > 1 AS copied",
            "piles > 1 AS spread",
        )
        .repartition(parallelism(docs.sparkSession), "pile")
        .sortWithinPartitions("pile")
    )
    schema = pa.schema(key_field | SPAN_FIELDS | {"witness": pa.binary()})
    candidate_spans = map_batches(
        partitioned, partial(_find_repeats, length=min_bytes), schema
    )

    digest_window = Window.partitionBy(
        coalesce("witness", unhex(F.hex(xxhash64("key"))))
    )
    repeated_spans = (
        candidate_spans.withColumn("met", count("*").over(digest_window) > 1)
        .where("witness IS NULL OR met")
        .groupBy("key")
        .agg(sort_array(collect_list(struct(*SPAN_FIELDS))).alias("spans"))
    )
    schema = pa.schema(key_field | {"copies": pa.int64()} | REMOVAL_RESULT_FIELDS)
    return (
        map_batches(texts.join(repeated_spans, "key", "left"), _remove_spans, schema)
        .withColumn("owed", explode(sequence("copies", lit(1), lit(-COPIES_PER_ARRAY))))
        .withColumn(
            "copy", expr(f"explode(sequence(1, least(owed, {COPIES_PER_ARRAY})))")
        )
        .select("key.doc_id", *REMOVAL_RESULT_FIELDS)
    )


def _find_candidate_segments(stretches: DataFrame, per_pile: int) -> DataFrame:
    """Return each text's segments that have a repeated anchor, with that anchor's partition count."""
    stretches = materialize_step(stretches)
    repeated_anchors = materialize_step(
        stretches.groupBy("anchor")
        .agg(
            F.sum("sightings").alias("total"),
            ceil(count("*") / per_pile).alias("piles"),
        )
        .where("total > 1")
    )
    return (
        lookup_join(
            stretches, {"anchor": repeated_anchors}, spread_by="key", how="inner"
        )
        .groupBy("key")
        .agg(collect_set(struct("start", "size", "anchor", "piles")).alias("stretches"))
    )


def _find_segments(batches: Batches, length: int) -> Batches:
    for batch in batches:
        if chunks := list(split_into_anchored_segments(*unpack(batch["data"]), length)):
            segments = Segments(*map(np.concatenate, zip(*chunks)))
            columns = {
                name: pa.array(getattr(segments, name), dtype)
                for name, dtype in SEGMENT_FIELDS.items()
            }
            yield pa.record_batch({"key": batch["key"].take(segments.row), **columns})


def _find_repeats(batches: Batches, length: int) -> Batches:
    """Yield the repeated spans in sorted partitions, plus one digest per bucket for salted ones."""
    for batch, _ in rebatch_by_group(batches, "pile", sized_by="data", size=SORT_BYTES):
        encoded = batch["data"].dictionary_encode()
        (data, offsets), row_to_segment = (
            unpack(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        copies = np.bincount(row_to_segment, 1 + np.asarray(batch["copied"]))
        window_counts = np.diff(offsets) - length + 1
        segment_ids = get_parent_indices(sizes_to_offsets(window_counts))
        window_starts = concat_ranges(0, window_counts)
        buckets = compute_bucket_pointers(data, length)[
            offsets[segment_ids] + window_starts
        ]
        is_repeated = np.bincount(buckets, copies[segment_ids])[buckets] > 1

        runs = find_run_offsets(segment_ids, is_repeated)
        first_windows = runs[:-1][is_repeated[runs[:-1]]]
        last_windows = runs[1:][is_repeated[runs[:-1]]] - 1
        span_offsets = np.searchsorted(
            segment_ids[first_windows], np.arange(len(offsets))
        )
        span_counts = np.diff(span_offsets)[row_to_segment]
        rows = get_parent_indices(sizes_to_offsets(span_counts))
        selected = concat_ranges(span_offsets[row_to_segment], span_counts)
        starts = window_starts[first_windows[selected]]
        ends = window_starts[last_windows[selected]] + length
        yield _to_text_spans(
            batch, rows, starts, ends, pa.nulls(len(rows), pa.binary())
        )

        if len(salted_rows := np.flatnonzero(batch["spread"])):
            segment_to_row = np.full(len(window_counts), -1)
            segment_to_row[row_to_segment[salted_rows]] = salted_rows
            selected = np.flatnonzero(segment_to_row[segment_ids] >= 0)
            selected = selected[np.unique(buckets[selected], return_index=True)[1]]
            rows, starts, text = (
                segment_to_row[segment_ids[selected]],
                window_starts[selected],
                data.tobytes(),
            )
            positions = (offsets[segment_ids[selected]] + starts).tolist()
            digests = [
                blake2b(text[pos : pos + length], digest_size=16).digest()
                for pos in positions
            ]
            yield _to_text_spans(
                batch, rows, starts, starts + length, pa.array(digests, pa.binary())
            )


def _to_text_spans(
    stretches: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    digests: pa.Array,
) -> pa.RecordBatch:
    """Convert segment-relative spans to offsets in the full text."""
    segment_starts = stretches["start"].to_numpy()[rows]
    start, end = ((segment_starts + offset).astype(np.int32) for offset in (start, end))
    key = stretches["key"].take(rows)
    return pa.record_batch({"key": key, "start": start, "end": end, "witness": digests})


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        starts, ends = (
            offsets.to_numpy() for offsets in batch["spans"].flatten().flatten()
        )
        results = (
            _remove_text_spans(
                text.as_py(), starts[lo:hi].tolist(), ends[lo:hi].tolist()
            )
            for text, (lo, hi) in zip(
                batch["data"], pairwise(sizes_to_offsets(span_counts))
            )
        )
        columns = dict(
            zip(
                REMOVAL_RESULT_FIELDS,
                map(pa.array, zip(*results), REMOVAL_RESULT_FIELDS.values()),
            )
        )
        yield pa.record_batch(
            {"key": batch["key"], "copies": batch["copies"], **columns}
        )


def _remove_text_spans(
    text: bytes, starts: list[int], ends: list[int]
) -> tuple[int, list, bytes]:
    boundaries = [0]
    for start, end in zip(starts, ends):
        if len(boundaries) > 1 and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], end)
        else:
            boundaries += [start, end]
    boundaries.append(len(text))
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return len(text), list(zip(boundaries[1::2], boundaries[2::2])), remaining_text


def passage_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the removed byte and span counts per document, with a digest of the remaining text."""
    zero = lit(0).cast("bigint")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
