"""Distributed greedy maximal independent set: select each node in order unless a neighbour is already selected."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from newsieve.scale.components import connected_components
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize, materialize_counting

EDGES_PER_PARTITION = 2_000_000
_SELECTION_SCHEMA = pa.schema({"node": pa.int64(), "kept": pa.bool_()})


def _verdicts(
    edges: Iterator[tuple[int, int, int]],
) -> Iterator[dict[str, int | bool | None]]:
    """Yield whether each ``b`` in sorted ``(component, b, a)`` is kept, or None if an earlier partition decides it."""
    for _, component_edges in groupby(edges, itemgetter(0)):
        is_selected: dict[int, bool | None] = {}
        for node, node_edges in groupby(component_edges, itemgetter(1)):
            neighbour_states = {
                is_selected.get(neighbour)
                for _, _, neighbour in node_edges
                if neighbour != node
            }
            is_selected[node] = (
                False
                if True in neighbour_states
                else None if None in neighbour_states else True
            )
            yield {"node": node, "kept": is_selected[node]}


def _select_nodes_greedily(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decisions = _verdicts(
        edge for batch in batches for edge in zip(*batch.to_pydict().values())
    )
    while rows := list(islice(decisions, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, _SELECTION_SCHEMA)


def greedy_independent_set(
    edges: DataFrame, stretch_edges: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return the ``node`` values in the greedy independent set of materialized ``(a, b)`` edges, where ``a < b``.

    Edges are range-partitioned and sorted by component and node, with about ``stretch_edges`` edges per partition, and
    each task scans one partition. One pass resolves any component contained in a single partition, regardless of path
    length. For a component that spans partitions, resolved nodes and the neighbours of selected nodes are removed and
    the rest is processed again; every pass resolves at least its first partition. Computing connected components is
    skipped if the graph fits in one partition.
    """
    if 3 * edges.count() < stretch_edges:
        labelled_nodes = edges.select(explode(array("a", "b")), lit(0)).distinct()
    else:
        labelled_nodes = connected_components(edges)
    components = materialize(labelled_nodes.toDF("b", "component"))
    # Add a self-loop to every node so that nodes with no earlier neighbour are still visited.
    self_loops = components.withColumn("a", col("b"))
    pending_edges = skew_aware_join(
        edges.select("a", "b"), components, "b", salt_by="a"
    ).unionByName(self_loops)
    selected_dfs = []
    while True:
        pending_edges = materialize(pending_edges)
        partitioned = pending_edges.repartitionByRange(
            pending_edges.count() // stretch_edges + 1, "component", "b"
        )
        sorted_edges = partitioned.sortWithinPartitions("component", "b").select(
            "component", "b", "a"
        )
        scan_results = sorted_edges.mapInArrow(
            _select_nodes_greedily, "node long, kept boolean"
        )
        decisions, (unresolved_count,) = materialize_counting(
            scan_results, col("kept").isNull()
        )
        selected_dfs.append(decisions.filter("kept").select("node"))
        if not unresolved_count:
            return reduce(DataFrame.union, selected_dfs)
        excluded_nodes = (
            skew_aware_join(
                pending_edges, selected_dfs[-1].toDF("a"), "a", "left_semi", salt_by="b"
            )
            .select("b")
            .distinct()
        )
        remaining_nodes = materialize(
            decisions.filter("kept IS NULL").select("node").subtract(excluded_nodes)
        )
        for join_col, salt_col in ("ab", "ba"):
            pending_edges = skew_aware_join(
                pending_edges,
                remaining_nodes.toDF(join_col),
                join_col,
                "left_semi",
                salt_by=salt_col,
            )
