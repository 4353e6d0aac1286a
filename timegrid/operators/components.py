"""Connected components.

The graph is contracted by the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). They never increase the edge count, and need few iterations even for long chains.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.operators.keyed import salted_join
from timegrid.session import register_pickle_by_value
from timegrid.staging import scratch_tables, staged

register_pickle_by_value(__name__)

# The replicated side of these joins is about as large as the other, so use few salts and leave most skew to AQE.
_NUM_SALTS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated node with the smallest node ID in its component.

    Args:
        edges: Two bigint columns, the endpoints of an undirected edge. Duplicates and self-loops are ignored.

    Returns:
        One row per non-isolated node, with the columns ``node`` and ``component``.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a <> b")
    with scratch_tables(edges.sparkSession) as materialize:
        parent_edges = materialize(
            non_loop_edges.selectExpr(
                "greatest(a, b) AS node", "least(a, b) AS parent"
            ).distinct()
        )
        while not _is_star_forest(parent_edges):
            parent_edges = materialize(
                _small_star(materialize(_large_star(parent_edges)))
            )
        roots = parent_edges.selectExpr("parent AS node", "parent").distinct()
        return staged(
            parent_edges.unionByName(roots).withColumnRenamed("parent", "component"),
            "components",
        )


def spanning_forest(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to at most one per node, preserving the connected components."""
    nodes, endpoint_idx = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    roots = nodes[local_connected_components(len(nodes), *endpoint_idx.reshape(2, -1))]
    return nodes[nodes != roots], roots[nodes != roots]


def local_connected_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in the component of each node from 0 to ``num_nodes - 1``."""
    parents = np.arange(num_nodes)
    while (parents[sources] != parents[targets]).any():
        roots = np.stack([parents[sources], parents[targets]])
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every node to its parent's smallest neighbour, or keep the parent if it is smaller."""
    incident_edges = edges.selectExpr("explode(array(node, parent)) AS hub", "parent")
    min_neighbours = (
        incident_edges.groupBy("hub")
        .agg(F.min("parent").alias("least"))
        .toDF("parent", "least")
    )
    return (
        salted_join(edges, min_neighbours, ["parent"], "node", _NUM_SALTS)
        .selectExpr("node", "least AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        salted_join(edges, min_parents, ["node"], "parent", _NUM_SALTS)
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, is_child)"
    )
    node_status = endpoints.groupBy("member").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
