"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tauline.functions.sql import to_aliased_columns
from tauline.llm.corpus import store
from tauline.operators.skew import lookup

# Number of edges a task buffers before contracting them.
_CHUNK_EDGES = 1 << 20


def _build_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link each node directly to the smallest node reachable through ``edges``, preserving connectivity."""
    endpoints = np.concatenate(
        [batch[name].to_numpy() for name in ("node", "parent") for batch in edges]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    (src, dst), root = np.split(node_indices, 2), np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    has_parent = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _CHUNK_EDGES:
            yield _build_star_edges(chunk)
            chunk = []
    if chunk:
        yield _build_star_edges(chunk)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges per partition. Sorting keeps a node's parents together and makes task retries deterministic."""
    return edges.sortWithinPartitions("node", "parent").mapInArrow(
        _contract_partition, "node bigint, parent bigint"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node in its component, for every non-root node.

    ``edges`` has two bigint columns. Each edge is directed from its larger endpoint to a parent. Each
    iteration co-locates the parents of each node, contracts edges within each partition, and then applies
    pointer jumping (parent to grandparent), which halves long paths. Edges are partitioned by their
    larger endpoint, so the edges of a high-degree hub are never concentrated in one task.
    """
    endpoint_cols = ", ".join(edges.columns)
    edges = edges.selectExpr(
        f"greatest({endpoint_cols}) AS node", f"least({endpoint_cols}) AS parent"
    )
    while True:
        forest = store(_contract_edges(_contract_edges(edges).repartition("node")))
        endpoints_by_node = forest.selectExpr(
            "stack(2, node, 1, parent, 0) AS (node, points)"
        ).groupBy("node")
        if (
            endpoints_by_node.agg(
                *to_aliased_columns(unsettled="sum(points) + 1 - min(points) > 1")
            )
            .filter("unsettled")
            .isEmpty()
        ):
            return forest.withColumnRenamed("parent", "root")
        grandparents = store(
            forest.groupBy("node")
            .agg(*to_aliased_columns(grandparent="min(parent)"))
            .toDF("parent", "grandparent")
        )
        edges = lookup(forest, grandparents, ["parent"]).selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )
