"""Connected components for graphs of any size or shape with 64-bit node IDs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.partitioning import look_up
from newsmill.workspace import checkpoint, save_intermediate, ship_package

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that an edge ``(a, b)`` links to another.

    A component is identified by one of its node IDs. Each iteration contracts every node into the
    neighbour with the smallest hash. This shrinks even a long chain by a constant factor, while
    the edges of a high-degree node stay distributed across many tasks. Once at most
    ``edges_per_task`` edges remain, a single task finishes the computation.
    """
    ship_package(edges.sparkSession)
    contractions = []
    while (edges := _deduplicate_edges(edges)).count() > edges_per_task:
        contractions.append(
            representatives := checkpoint(
                _find_representatives(edges, seed=len(contractions))
            )
        )
        partly_relabeled = checkpoint(_relabel_endpoint(edges, "a", representatives))
        # Writing a table also resets Spark's size estimate, which would multiply with every join.
        edges = save_intermediate(
            _relabel_endpoint(partly_relabeled, "b", representatives), "edges"
        )
    labels = edges.groupBy().applyInArrow(
        _compute_local_components, "node bigint, component bigint"
    )
    for representatives in reversed(contractions):
        joined = look_up(
            representatives, labels.withColumnRenamed("node", "leader"), "leader"
        )
        component = F.coalesce("component", "leader").alias("component")
        labels = save_intermediate(joined.select("node", component), "components")
    return labels


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[n]`` and ``b[n]`` in place.

    ``roots`` maps each item to the smallest member of its set.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint(ordered.filter(F.col("a") != F.col("b")).distinct())


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), e).alias("hash"), F.col(e).alias("end"))
        for e in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.end", "offer.hash").alias("leader")
    )


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace one endpoint of every edge with its representative."""
    joined = look_up(
        edges, representatives.withColumnRenamed("node", endpoint_col), endpoint_col
    )
    return joined.withColumn(endpoint_col, F.col("leader")).drop("leader")


def _compute_local_components(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *np.split(node_indices, 2))
    return pa.table({"node": nodes, "component": nodes[roots]})
