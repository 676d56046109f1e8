"""Connected components of a graph with 64-bit node ids.

Iterations alternate the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), and each task also contracts its own edges locally. Edges point from the larger node to the smaller and
are partitioned by the larger, so the many edges into the root of a large component never land in a single task.
A node's outgoing edges need not be colocated either: its minimum root is computed by partial aggregation and joined
back to them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import distribute_package
from tillcast.workspace import materialize

LINKS = "node bigint, root bigint"

# Approximate number of edges that a task contracts at a time.
BLOCK_LINKS = 500_000


def compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Given a 2 x N array of edges, return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def contract_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`compute_star_edges` to a stream of edges in blocks of bounded size."""
    block, size = [np.zeros((2, 0), np.int64)], 0
    for edges in edge_arrays:
        if size >= BLOCK_LINKS:
            yield pa.record_batch(
                list(compute_star_edges(np.hstack(block))), ["node", "root"]
            )
            block, size = [], 0
        block.append(edges)
        size += edges.shape[1]
    yield pa.record_batch(list(compute_star_edges(np.hstack(block))), ["node", "root"])


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.array([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root, then redirect each edge to its root's minimum root."""
    # With both join inputs materialized, adaptive query execution can split the skewed partition of a high-degree node.
    min_roots = materialize(edges.groupBy("node").agg(F.min("root").alias("least")))
    other_roots = (
        edges.join(min_roots, "node").filter("root > least").select("root", "least")
    )
    with_next_root = min_roots.union(other_roots).join(
        min_roots.toDF("least", "further"), "least", "left"
    )
    return with_next_root.select("node", F.coalesce("further", "least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("uses")
    )
    return degrees.filter("is_node = 1 AND uses > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the smallest node in its component.

    Each row of ``edges`` has a ``node`` and a smaller ``root``. A node may have any number of edges.
    """
    distribute_package(edges.sparkSession)
    while True:
        edges = materialize(
            edges.hint("rebalance", "node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract, LINKS)
        )
        if _is_star_forest(edges):
            return edges
        edges = _contract_stars(edges)
