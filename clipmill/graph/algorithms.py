"""Iterative graph algorithms on a DataFrame of distinct ``source`` to ``target`` edges.

Each iteration is a join and an aggregation whose result is checkpointed to shared storage, so
losing an executor recomputes only part of one iteration. Joins use ``lookup_join``, which mitigates
skew by spreading a high-degree node's edges across many tasks.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clipmill.operators.lineage import materialize, materialize_and_measure
from clipmill.operators.lookup import lookup_join, repeated_lookup

LEVELS_PER_COMPACTION = 16


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.union(
        edges.withColumns({"source": col("target"), "target": col("source")})
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``in_degree`` and ``out_degree`` of every ``node`` that appears in an edge."""
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("side", "node")
    )
    return endpoints.groupBy("node").agg(
        count_if(col("side") == 1).alias("in_degree"),
        count_if(col("side") == 0).alias("out_degree"),
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute PageRank, returning the ``compute_degrees`` columns plus each node's ``rank``.

    A rank is a scalar base rank common to all nodes plus the contributions from incoming edges.
    Ranks sum to 1, so any rank not propagated along an edge is redistributed evenly. This includes
    the rank of dangling nodes, which have no outgoing edges.
    """
    edges = materialize(edges)
    nodes, node_count = materialize_and_measure(compute_degrees(edges), F.count("*"))
    out_degrees = nodes.selectExpr("node AS source", "out_degree")
    # Add zero-weight self-loops so that nodes with no incoming edges are not dropped.
    weighted_edges = materialize(
        lookup_join(edges, {"source": out_degrees}, spread_by="target")
        .select("source", "target", (damping / col("out_degree")).alias("weight"))
        .union(nodes.selectExpr("node", "node", "0D"))
    )
    contribs = nodes.selectExpr("node AS source", "0D AS received")
    base_rank = 1 / max(node_count, 1)
    with repeated_lookup(weighted_edges, "source", spread_by="target") as join_edges:
        for _ in range(iterations):
            edge_contrib = (col("received") + base_rank) * col("weight")
            totals = join_edges(contribs).groupBy("target").agg(F.sum(edge_contrib))
            contribs, propagated_rank = materialize_and_measure(
                totals.toDF("source", "received"), zeroifnull(F.sum("received"))
            )
            base_rank = (1 - propagated_rank) / max(node_count, 1)
    ranks = contribs.select("source", col("received") + base_rank).toDF("node", "rank")
    return nodes.join(ranks, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, ignoring direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into the lowest-hash node among itself and its neighbours.
    The graph shrinks by a constant factor per iteration, so even a long chain converges quickly.
    """
    mappings = []
    edges, edge_count = materialize_and_measure(
        edges.select("source", "target"), F.count("*")
    )
    while edge_count or not mappings:
        candidates = add_reverse_edges(edges).select(
            col("source").alias("node"),
            explode(array("source", "target")).alias("option"),
        )
        priority = struct(xxhash64("option", lit(len(mappings))), "option")
        mapping = materialize(
            candidates.groupBy("node").agg(min_by("option", priority).alias("parent"))
        )
        mappings.append(mapping)
        parents = {
            side: mapping.toDF(side, f"{side}_parent") for side in ("source", "target")
        }
        contracted = (
            lookup_join(
                edges.withColumn("edge", xxhash64("source", "target")), parents, "edge"
            )
            .filter("source_parent != target_parent")
            .selectExpr(
                "least(source_parent, target_parent) AS source",
                "greatest(source_parent, target_parent) AS target",
            )
        )
        edges, edge_count = materialize_and_measure(contracted.distinct(), F.count("*"))

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, {"parent": components.toDF("parent", "component")}, "node"
        )
        components = materialize(
            joined.select("node", coalesce("component", "parent").alias("component"))
        )
    return components


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``seed`` and the distance in ``hops``.

    Runs a multi-source breadth-first search until the frontier is empty. Ties are broken by the
    smallest seed.
    """
    frontier = materialize(
        seeds.toDF("node").selectExpr("node", "0 AS hops", "node AS seed")
    )
    visited = frontier
    with repeated_lookup(
        materialize(edges), "source", spread_by="target"
    ) as join_edges:
        for hops in count(1):
            neighbours = (
                join_edges(frontier.withColumnRenamed("node", "source"))
                .groupBy(col("target").alias("node"))
                .agg((F.min("hops") + 1).alias("hops"), F.min("seed").alias("seed"))
                # Spark would push an anti join below the aggregation, where hub nodes cause skew.
                .join(visited.selectExpr("node", "true AS known"), "node", "left")
            )
            frontier, frontier_size = materialize_and_measure(
                neighbours.filter("known IS NULL").drop("known"), F.count("*")
            )
            if not frontier_size:
                break
            visited = visited.union(frontier)
            if hops % LEVELS_PER_COMPACTION == 0:
                visited = materialize(visited)
    return visited


def detect_communities(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign a ``community`` to each ``node`` of an undirected graph whose edges have a ``weight``.

    Uses modularity-based label propagation (Barber and Clark, 2009): a node joins the community
    where its edge weight most exceeds the expected weight, so no community absorbs the whole graph.
    Only half of the nodes may move per iteration, which keeps neighbouring labels from oscillating.
    """
    symmetric_edges, total_weight = materialize_and_measure(
        add_reverse_edges(edges), F.sum("weight")
    )
    nodes = symmetric_edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    nodes = materialize(nodes.withColumn("community", col("node")))
    with repeated_lookup(symmetric_edges, "target", spread_by="source") as join_edges:
        for iteration in range(iterations):
            bucket = pmod(xxhash64("source", lit(iteration // 2)), lit(2))
            messages = join_edges(nodes.selectExpr("node AS target", "community"))
            nodes = materialize(
                _assign_best_communities(
                    nodes, messages.filter(bucket == iteration % 2), total_weight
                )
            )
    return nodes.drop("strength")


def _assign_best_communities(
    nodes: DataFrame, messages: DataFrame, total_weight: float
) -> DataFrame:
    """Assign each node to the community with the highest modularity gain.

    The candidates are its current community and the neighbouring communities in ``messages``.
    """
    candidates = (
        nodes.selectExpr("node", "community", "0D AS weight")
        .union(messages.select("source", "community", "weight"))
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("tie"))
        .withColumn("option", xxhash64("node", "community"))
    )
    lookups = {
        "node": nodes.withColumnRenamed("community", "own"),
        "community": nodes.groupBy("community").agg(F.sum("strength").alias("volume")),
    }
    strength = col("strength")
    is_current = col("community") == col("own")
    volume_without_node = col("volume") - when(is_current, strength).otherwise(0)
    gain = F.round(col("tie") - strength * volume_without_node / total_weight, 9)
    return (
        lookup_join(
            candidates,
            lookups,
            "option",
            hot_in=messages.withColumnRenamed("source", "node"),
        )
        .groupBy("node", "strength")
        .agg(min_by("community", struct(-gain, "community")).alias("community"))
    )
