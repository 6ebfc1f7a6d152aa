"""Distributed connected components using recursive graph contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lag, lit, xxhash64

from beatwatch.operators.chunks import map_chunks
from beatwatch.operators.joins import materialize_lookup
from beatwatch.scratch import materialize, materialize_with_metrics

# Number of edges a task holds in memory at a time.
CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each node in ``edges`` (``node``, ``other``) with the smallest id in its ``component``.

    Edges are range-partitioned by both endpoints, which also splits up high-degree nodes. Each
    task contracts its edges into local roots, and the edges between roots form the next, smaller
    graph. Roots are chosen by a random priority that is reseeded each round, so the graph shrinks
    even when ids have no locality.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("node", "other"), edges=count("*")
    )
    endpoint_cols = edges.columns
    if metrics.edges <= CHUNK_EDGES:
        local_edges = edges.coalesce(1).withColumns(
            {f"{name}_lot": col(name) for name in endpoint_cols}
        )
        return _contract_edges(local_edges).withColumnRenamed("root", "component")

    partitioned_edges = (
        edges.union(edges.select("other", "node"))
        .repartitionByRange(*endpoint_cols)
        .sortWithinPartitions(*endpoint_cols)
        .withColumns(
            {f"{name}_lot": xxhash64(name, lit(seed)) for name in endpoint_cols}
        )
    )
    labels = materialize(
        merge_overlapping_sets(_contract_edges(partitioned_edges), seed + 1)
    )
    min_nodes = materialize_lookup(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return labels.join(min_nodes, "component").select(
        "node", col("smallest").alias("component")
    )


def merge_overlapping_sets(members: DataFrame, seed: int = 0) -> DataFrame:
    """Merge sets that share a node. ``members`` has one row per ``node`` and set id (``root``).

    Returns each node with its ``component``, the smallest id among the merged sets. The sets are
    task-local components, so a node has one input row per task that processed it, not per edge.
    """
    previous_root = lag("root").over(Window.partitionBy("node").orderBy("root"))
    members = materialize(members.withColumn("previous", previous_root))
    overlaps = members.filter(col("root") != col("previous"))
    edges = overlaps.select("root", "previous").distinct().toDF("node", "other")
    root_components = materialize_lookup(
        connected_components(edges, seed).toDF("root", "component")
    )
    return (
        members.filter(isnull("previous"))
        .join(root_components, "root", "left")
        .select("node", coalesce("component", "root").alias("component"))
    )


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each index in ``range(size)`` to the smallest index in its connected component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    return map_chunks(edges, _find_local_roots, "node bigint, root bigint", CHUNK_EDGES)


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Map each node in ``edges`` to the node with the lowest priority in its local component."""
    endpoints = np.concatenate([edges["node"], edges["other"]])
    priorities = np.concatenate([edges["node_lot"], edges["other_lot"]])
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities[first_indices], kind="stable")
    left, right = np.split(np.argsort(priority_order)[inverse], 2)
    nodes = nodes[priority_order]
    return pa.table(
        {"node": nodes, "root": nodes[find_component_roots(len(nodes), left, right)]}
    )
