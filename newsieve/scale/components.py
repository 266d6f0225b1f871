"""Connected components of an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes in a batch of edges and the smallest node id in each node's component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _local_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` per Arrow batch of edges, where ``root`` is the smallest node reachable in that batch."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = local_connected_components(
                batch["a"].to_numpy(), batch["b"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    return edges.select("a", "b").mapInArrow(find_roots, "node long, root long")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the ``(a, b)`` edges; a component's id is its smallest node.

    Components are first computed within each batch of edges. When a node has different roots in different batches,
    those roots are linked to form the edges of the next recursion level. Each level at least doubles the distance that
    labels propagate, and if related edges are co-located the first level does nearly all the work.
    """
    local_roots = materialize(_local_component_roots(edges))
    labels = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("component"))
    )
    conflicts = skew_aware_join(local_roots, labels, "node", salt_by="root").filter(
        col("root") != col("component")
    )
    root_edges = materialize(conflicts.select("root", "component").distinct()).toDF(
        "a", "b"
    )
    if root_edges.isEmpty():
        return labels
    symmetric_edges = root_edges.union(root_edges.select("b", "a")).orderBy("a", "b")
    merged_labels = materialize(connected_components(symmetric_edges)).toDF(
        "component", "merged"
    )
    relabelled = skew_aware_join(
        labels, merged_labels, "component", "left", salt_by="node"
    )
    return relabelled.select("node", coalesce("merged", "component").alias("component"))
