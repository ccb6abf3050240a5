"""Cluster near-duplicate documents with ProbMinHash locality-sensitive hashing (LSH).

1. Compute a ProbMinHash signature from each text's weighted shingles and split it into bands.
   Identical texts are deduplicated into a single graph node.
2. Nodes that share a band key form a candidate group. Identical groups are deduplicated.
3. Verify each group with exact similarities, in blocks of bounded size, emitting a spanning forest
   instead of all pairs. Block assignment differs between groups, so this single linear pass
   connects even a very large cluster.
4. If a multi-block group still has several components, compare the nodes outside its largest
   component against every block. No similar pair in a group is missed, and group size is not
   capped. Nodes with too many unique shingles to match, such as pages that only share a template,
   are pruned.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from clipmill.llm.arrays import GOLDEN_GAMMA, mix, sizes_to_offsets, get_parent_indices
from clipmill.llm.components import EDGE_SCHEMA, find_connected_components
from clipmill.llm.corpus import (
    Batches,
    with_arrow_columns,
    digest,
    materialize_with_metrics,
    materialize_job,
    materialize_step,
    map_batches,
    sanitize_text,
    read_documents,
    get_unused_column_name,
    rebatch_by_group,
)
from clipmill.llm.probminhash import (
    TOLERANCE,
    WeightedSets,
    compute_signatures,
    find_spanning_edges,
)
from clipmill.llm.words import SHINGLE_WORDS
from clipmill.operators.lookup import lookup_join
from clipmill.session import parallelism

MIN_SIMILARITY = 0.8
SLOTS_PER_BAND = 6
# Maximum probability that a pair exactly at the similarity threshold shares no band.
FALSE_NEGATIVE_RATE = 1e-5
BLOCK_BYTES = 4 << 20
# Per-node overhead on top of the text size. This bounds the number of nodes per block.
NODE_BYTES = 4 << 10

WEIGHT_SHARE_SCHEMA = pa.schema(
    {"shingle": pa.int64(), "node": pa.binary(), "share": pa.float64()}
)


def cluster_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_representative`` for every row of ``docs``.

    Two full texts match if they are identical, or if the probability Jaccard similarity of their
    shingles is at least ``min_similarity``. A cluster is a connected component of matches. Its
    representative is the document with the smallest id, which is also the ``class_id``. Null ids
    sort last, and a hash of the text breaks ties.

    Null texts are treated as empty. Texts without words only match identical texts. Duplicate rows
    get the same result, and empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    members = _NearDuplicateSearch(min_similarity, shingle_words, block_bytes).classify(
        docs
    )
    clusters = lookup_join(
        members,
        {"component": materialize_step(_select_representatives(members))},
        "doc_id",
    )
    is_representative = struct("doc_id", "node") == col("representative")
    return clusters.select(
        "doc_id",
        col("representative.doc_id").alias("class_id"),
        is_representative.alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep only the representative row of each cluster, as defined by ``cluster_near_duplicates``.

    All columns are preserved. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _NearDuplicateSearch(min_similarity, shingle_words, block_bytes).classify(
        docs
    )
    join_key = get_unused_column_name(docs, "representative")
    return (
        docs.withColumn(join_key, struct("doc_id", _build_node_id()))
        .dropDuplicates([join_key])
        .join(
            _select_representatives(members).select(
                col("representative").alias(join_key)
            ),
            join_key,
            "semi",
        )
        .drop(join_key)
    )


def _build_node_id() -> Column:
    return digest(sanitize_text("text")).alias("node")


def _select_representatives(members: DataFrame) -> DataFrame:
    representative = min_by(
        struct("doc_id", "node"), struct(isnull("doc_id"), "doc_id", "node")
    )
    return members.groupBy("component").agg(representative.alias("representative"))


class _NearDuplicateSearch:
    def __init__(self, threshold: float, width: int, block_bytes: int) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the least similarity must be above 0 and at most 1")
        self._threshold = threshold
        self._width = width
        self._block_bytes = block_bytes
        band_miss_prob = max(1 - threshold**SLOTS_PER_BAND, FALSE_NEGATIVE_RATE)
        self._bands = math.ceil(
            math.log(FALSE_NEGATIVE_RATE) / math.log(band_miss_prob)
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``node`` and ``component`` for every row, leaving no text persisted."""
        return materialize_job(docs.sparkSession, partial(self._classify, docs))

    def _classify(self, docs: DataFrame) -> DataFrame:
        load = octet_length(sanitize_text("text")).cast("bigint") + NODE_BYTES
        texts = docs.select(
            "doc_id",
            _build_node_id(),
            sanitize_text("text").alias("text"),
            load.alias("load"),
        )
        sketch_fn = partial(_compute_band_keys, bands=self._bands, width=self._width)
        schema = pa.schema({"buckets": pa.list_(pa.int64())})
        sketches = materialize_step(
            with_arrow_columns(texts, col("text"), schema, sketch_fn).drop("text")
        )

        nodes = texts.drop("doc_id").dropDuplicates(["node"])
        candidates, max_blocks = materialize_with_metrics(
            nodes.join(self._groups(sketches), "node"),
            F.max(array_max("groups.blocks")),
        )
        singletons = _explode_groups(candidates.withColumn("component", col("node")))
        tile_columns = {
            "tile": _build_tile_key(_assign_block("blocks")),
            "is_guest": lit(False),
        }
        components = find_connected_components(
            self._links(singletons.withColumns(tile_columns))
        )
        if (max_blocks or 0) > 1:
            components = self._across_blocks(candidates, components)
        return _with_component(sketches.select("doc_id", "node"), components, "doc_id")

    def _groups(self, sketches: DataFrame) -> DataFrame:
        """Return each ``node`` that shares an LSH bucket, with its ``groups`` and their block counts."""
        nodes = sketches.select("node", "load", "buckets").distinct()
        node_buckets = nodes.select("node", "load", explode("buckets").alias("bucket"))
        shared_buckets = materialize_step(
            node_buckets.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                bit_xor(xxhash64("node")).alias("group"),
                self._blocks(F.sum("load")).alias("blocks"),
            )
            .filter("size > 1")
        )
        buckets = sketches.select(explode("buckets").alias("bucket"))
        return (
            lookup_join(
                node_buckets,
                {"bucket": shared_buckets},
                "node",
                "inner",
                hot_in=buckets,
            )
            .groupBy("node")
            .agg(collect_set(struct("group", "blocks")).alias("groups"))
        )

    def _across_blocks(self, candidates: DataFrame, components: DataFrame) -> DataFrame:
        """Merge ``components`` that are connected by edges between different blocks of a group."""
        multi_block = candidates.withColumn(
            "groups", F.filter("groups", lambda g: g.blocks > 1)
        )
        nodes = materialize_step(
            _with_component(multi_block.filter("size(groups) > 0"), components, "node")
        )
        unresolved_groups, max_probe_blocks = self._undecided(_explode_groups(nodes))
        # One probe block at most doubles a group's work, so pruning only pays off with more than one.
        if max_probe_blocks > 1:
            nodes = materialize_step(
                nodes.join(self._unlinkable(nodes), "node", "anti")
            )
            unresolved_groups, max_probe_blocks = self._undecided(
                _explode_groups(nodes)
            )
        if not max_probe_blocks:
            return components
        members = lookup_join(
            _explode_groups(nodes), {"group": unresolved_groups}, "node", "inner"
        )
        targets = members.withColumn("party", _each("parties")).withColumn(
            "block", _assign_block("blocks")
        )
        probes = members.filter("component != largest").withColumn(
            "block", _each("blocks")
        )
        tile_rows = targets.withColumn("is_guest", lit(False)).unionByName(
            probes.withColumns(
                {"party": _assign_block("parties"), "is_guest": lit(True)}
            )
        )
        edges = self._links(
            tile_rows.withColumn("tile", _build_tile_key(col("block"), col("party")))
        )
        return find_connected_components(edges.union(components))

    def _undecided(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the groups with multiple components, and their maximum probe block count.

        Probes are the nodes outside a group's largest component. ``parties`` counts their blocks.
        """
        return materialize_with_metrics(
            members.groupBy("group", "component")
            .agg(F.sum("load").alias("load"))
            .groupBy("group")
            .agg(
                max_by("component", struct("load", "component")).alias("largest"),
                self._blocks(F.sum("load") - F.max("load")).alias("parties"),
            )
            .filter("parties > 0"),
            zeroifnull(F.max("parties")),
        )

    def _unlinkable(self, nodes: DataFrame) -> DataFrame:
        """Return nodes whose weight fraction shared with all others combined is below the threshold."""
        texts = nodes.select("node", "text")
        shingles = map_batches(
            texts,
            partial(_compute_weight_shares, width=self._width),
            WEIGHT_SHARE_SCHEMA,
        )
        return (
            shingles.groupBy("shingle")
            .agg(F.min("node"), F.min("share"), F.count("*"))
            .toDF(*WEIGHT_SHARE_SCHEMA.names, "batches")
            .filter("batches = 1 AND node IS NOT NULL")
            .groupBy("node")
            .agg(F.sum("share").alias("unshared"))
            .filter(col("unshared") > 1 - self._threshold + 2 * TOLERANCE)
        )

    def _links(self, members: DataFrame) -> DataFrame:
        tiles = (
            members.select("tile", "is_guest", "node", "component", "text")
            .repartition(parallelism(members.sparkSession), "tile")
            .sortWithinPartitions("tile", desc("is_guest"), "node")
        )
        verify_fn = partial(_verify_tiles, threshold=self._threshold, width=self._width)
        return map_batches(tiles, verify_fn, EDGE_SCHEMA)

    def _blocks(self, load: Column) -> Column:
        return ceil(load / self._block_bytes)


def _explode_groups(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "text", "load", "component", inline("groups"))


def _assign_block(count: str) -> Column:
    return pmod(xxhash64("node", "group"), count)


def _each(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _build_tile_key(*block_indices: Column) -> Column:
    return xxhash64("group", *block_indices)


def _with_component(df: DataFrame, components: DataFrame, spread_by: str) -> DataFrame:
    joined = lookup_join(df, {"node": components}, spread_by)
    return joined.withColumn("component", coalesce("component", "node"))


def _compute_band_keys(texts: pa.Array, bands: int, width: int) -> list[pa.Array]:
    sets = WeightedSets.of_shingles(texts, width)
    has_words = np.diff(sets.offsets) > 0
    slots = compute_signatures(sets, bands * SLOTS_PER_BAND)[has_words]
    slots = mix(slots + np.arange(slots.shape[1], dtype=np.uint64) * GOLDEN_GAMMA)
    keys = slots.reshape(-1, SLOTS_PER_BAND).sum(axis=1).view(np.int64)
    return [pa.ListArray.from_arrays(sizes_to_offsets(has_words * bands), keys)]


def _compute_weight_shares(batches: Batches, width: int) -> Batches:
    """Yield each batch's distinct shingles with their node and their share of that node's weight.

    ``node`` is null if the shingle occurs in more than one node of the batch.
    """
    for batch in batches:
        sets = WeightedSets.of_shingles(batch["text"], width)
        rows = get_parent_indices(sets.offsets)
        shares = sets.weights / np.bincount(rows, sets.weights)[rows]
        shingles, first_idx, node_counts = np.unique(
            sets.elements, return_index=True, return_counts=True
        )
        nodes = batch["node"].take(pa.array(rows[first_idx], mask=node_counts > 1))
        yield pa.record_batch(
            [shingles.view(np.int64), nodes, shares[first_idx]],
            schema=WEIGHT_SHARE_SCHEMA,
        )


def _verify_tiles(batches: Batches, threshold: float, width: int) -> Batches:
    for batch, tile_offsets in rebatch_by_group(batches, "tile", sized_by="text"):
        sets = WeightedSets.of_shingles(batch["text"], width)
        labels = pc.dictionary_encode(batch["component"]).indices.to_numpy()
        probe_offsets = sizes_to_offsets(np.asarray(batch["is_guest"]))
        edges = []
        for start, end in pairwise(tile_offsets.tolist()):
            num_probes = probe_offsets[end] - probe_offsets[start]
            tile_edges = find_spanning_edges(
                sets.between(start, end), labels[start:end], num_probes, threshold
            )
            edges += [(start + source, start + target) for source, target in tile_edges]
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            [batch["node"].take(indices) for indices in endpoints], schema=EDGE_SCHEMA
        )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))
