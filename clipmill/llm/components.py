"""Connected components of a graph whose nodes are digests.

Each task contracts a bounded number of edges, regardless of their endpoints, so high-degree nodes
cause no skew. The edges between contracted nodes form a smaller graph, which is solved recursively.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, xxhash64

from clipmill.llm.corpus import (
    Batches,
    materialize_with_metrics,
    materialize_step,
    map_batches,
)
from clipmill.operators.lookup import lookup_join

EDGES_PER_TASK = 500_000
EDGE_SCHEMA = pa.schema({"source": pa.binary(), "target": pa.binary()})
COMPONENT_SCHEMA = pa.schema({"node": pa.binary(), "component": pa.binary()})


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` must follow ``EDGE_SCHEMA``. Self-loops are ignored.
    """
    endpoints = least("source", "target").alias("source"), greatest("source", "target")
    edges = (
        edges.filter("source != target")
        .select(*endpoints)
        .toDF(*EDGE_SCHEMA.names)
        .distinct()
    )
    edges, num_edges = materialize_with_metrics(edges, count("*"))
    num_partitions = max(math.ceil(num_edges / links_per_task), 1)
    contracted = map_batches(
        edges.repartition(num_partitions), _contract_edges, COMPONENT_SCHEMA
    )
    if num_partitions == 1:
        return materialize_step(contracted)

    parents = materialize_step(
        contracted.groupBy("node").agg(F.min("component").alias("parent"))
    )
    lookups = {
        endpoint: parents.toDF(endpoint, f"{endpoint}_parent")
        for endpoint in EDGE_SCHEMA.names
    }
    parent_edges = lookup_join(
        edges.withColumn("link", xxhash64(*EDGE_SCHEMA.names)), lookups, "link"
    )
    parent_edges = parent_edges.selectExpr(
        "source_parent AS source", "target_parent AS target"
    )
    parent_components = find_connected_components(
        parent_edges, links_per_task
    ).withColumnRenamed("node", "parent")
    resolved = lookup_join(parents, {"parent": parent_components}, spread_by="node")
    return materialize_step(
        resolved.selectExpr("node", "coalesce(component, parent) AS component")
    )


def _contract_edges(batches: Batches) -> Batches:
    edges = pa.Table.from_batches(
        [batch.cast(EDGE_SCHEMA) for batch in batches], EDGE_SCHEMA
    )
    nodes = (
        pa.chunked_array(edges[0].chunks + edges[1].chunks, pa.binary()).unique().sort()
    )
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    yield pa.record_batch([nodes, nodes.take(roots)], schema=COMPONENT_SCHEMA)
