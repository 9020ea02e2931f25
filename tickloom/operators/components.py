"""Connected components, using star contraction across the cluster and union-find within a task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, least, posexplode

from tickloom.session import checkpoint_and_release_shuffles

EDGES_PER_TASK = 20_000


def connected_components(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``. The two non-key columns are the edge endpoints.

    Roots and isolated nodes are omitted. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, which takes about log n iterations even for a chain. Each step is a partial
    aggregate and a join, so the neighbours of a high-degree node are never collected into a list.
    """
    endpoint_columns = links.drop(*keys).columns
    edges = links.select(
        *keys,
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("parent"),
    ).filter("node != parent")
    while True:
        edges = checkpoint_and_release_shuffles(edges.distinct())
        num_edges, num_non_star_nodes = _count_edges_and_non_star_nodes(edges, keys)
        edges = edges.coalesce(num_edges // EDGES_PER_TASK + 1)
        if not num_non_star_nodes:
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(_large_star(edges, keys), keys)


def _get_min_parents(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*keys, "node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = checkpoint_and_release_shuffles(
        _get_min_parents(edges, keys)
    ).withColumnRenamed("node", "parent")
    return edges.join(grandparents, [*keys, "parent"], "left").selectExpr(
        *keys, "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each node's edge to its smallest parent and attach its other parents to that parent."""
    joined = edges.join(_get_min_parents(edges, keys), [*keys, "node"])
    return joined.selectExpr(
        *keys, "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _count_edges_and_non_star_nodes(
    edges: DataFrame, keys: Sequence[str]
) -> tuple[int, int]:
    """Count the edges and the child nodes with degree above 1. A star has no such nodes."""
    endpoints = edges.select(
        *keys, posexplode(array("parent", "node")).alias("is_child", "vertex")
    )
    degrees = endpoints.groupBy(*keys, "vertex").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return tuple(
        degrees.selectExpr(
            "coalesce(sum(degree), 0) div 2", "count_if(is_child = 1 AND degree > 1)"
        ).first()
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> bool:
    """Merge the sets containing ``left[i]`` and ``right[i]`` in place, and return whether any were disjoint.

    Invariant on entry and exit: ``roots[i]`` is the smallest member of the set containing ``i``.
    """
    changed = False
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        changed = True
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
    return changed
