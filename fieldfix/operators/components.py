"""Connected components of a graph of any diameter."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldfix.operators.joins import SizedDataFrame, checkpoint_with_size
from fieldfix.workspace import checkpoint, checkpoint_with_totals


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``'s root, the smallest node id. Roots are omitted.

    Each row of ``input_edges`` connects nodes ``a`` and ``b``, and ``tile`` groups edges that are
    likely to share nodes. Edges are first merged within partitions, which resolves most components.
    Each subsequent iteration points every node at its smallest neighbour's smallest neighbour
    (pointer jumping), halving path lengths.
    """
    edges = checkpoint(_merge_within_tiles(input_edges))
    while True:
        parents = checkpoint_with_size(
            edges.groupBy("node").agg(expr("min(component) AS parent"))
        )
        updated_edges = _with_parents(edges, parents).selectExpr(
            # Reattach edges that lead to a non-parent neighbour to the node's parent.
            "if(component = parent, node, parent) AS a",
            "coalesce(beyond, component) AS b",
            "component <> parent OR beyond IS NOT NULL AS moved",
        )
        deduplicated = updated_edges.groupBy(
            expr("greatest(a, b) AS node"), expr("least(a, b) AS component")
        ).agg(expr("any(moved) AS moved"))
        checkpointed, totals = checkpoint_with_totals(
            deduplicated, moved=expr("count_if(moved)")
        )
        edges = checkpointed.filter("node <> component").drop("moved")
        if not totals["moved"]:
            return edges


def _with_parents(edges: DataFrame, parents: SizedDataFrame) -> DataFrame:
    """Add the parent of each edge's ``node`` as ``parent``, and of its ``component`` as ``beyond``."""
    # Most edges in a giant component point to its root, which skews the join key.
    neighbour_parents = replace(parents, rows=parents.rows.toDF("component", "beyond"))
    return neighbour_parents.added_to(edges, ["component"]).join(
        parents.join_side, "node"
    )


def _merge_within_tiles(edges: DataFrame) -> DataFrame:
    """Reduce each Arrow batch to edges from each node to the smallest node in its local component."""

    def to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate(batch.columns), return_inverse=True
            )
            a, b = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            has_parent = nodes != nodes[root]
            yield pa.record_batch(
                {"node": nodes[has_parent], "component": nodes[root[has_parent]]}
            )

    return (
        edges.repartition("tile")
        .sortWithinPartitions("tile")
        .select("a", "b")
        .mapInArrow(to_star_edges, "node bigint, component bigint")
    )
