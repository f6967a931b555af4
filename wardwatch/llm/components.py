"""Connected components: in-memory union-find for small graphs and a distributed algorithm for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.lookup import left_join_lookup, fits_broadcast
from wardwatch.session import materialize, materialize_as_parquet


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each edge's endpoints in place. ``roots`` maps each node to the smallest node in its component."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    Returns one row per node, excluding the component roots themselves. In each iteration, a node takes its smallest
    neighbour as its parent and is repointed to its grandparent, while every other edge is rewired to the parents of
    its endpoints. This halves path lengths and never increases the edge count.
    """
    edges = materialize(edges.distinct())
    can_broadcast = fits_broadcast(edges)
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = left_join_lookup(edges, parents, ["node"], "root", can_broadcast)
        joined = left_join_lookup(
            joined, parents.toDF("root", "next_root"), ["root"], "node", can_broadcast
        )
        endpoints = F.when(root == parent, node).otherwise(parent), F.coalesce(
            "next_root", "root"
        )
        # A checkpoint would keep Spark's size estimate, which these joins cube on each iteration until planning stalls.
        updated_edges = materialize_as_parquet(
            joined.filter(endpoints[0] != endpoints[1])
            .groupBy(
                F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
            )
            .agg(
                F.bool_or((endpoints[0] != node) | (endpoints[1] != root)).alias(
                    "has_moved"
                )
            ),
            "links",
        )
        edges = updated_edges.drop("has_moved")
        if not updated_edges.agg(F.bool_or("has_moved")).first()[0]:
            return edges
