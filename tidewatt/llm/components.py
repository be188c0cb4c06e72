"""Connected components, using union-find within a task and star contraction across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.operators.skew import lookup_join
from tidewatt.workspace import materialize


class SpanningForest:
    """Union-find that reduces the edges among ``ids`` to fewer than one per id, preserving components."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._node = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of indices into ``ids``."""
        left = self._root[self._node[left]]
        right = self._root[self._node[right]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def roots(self) -> np.ndarray:
        """Return the smallest id in the component of each element of ``ids``."""
        return self._ids[self._root[self._node]]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root ids and their roots, where a root is the smallest id in its component."""
        non_roots = np.flatnonzero(self._root != np.arange(len(self._root)))
        return self._ids[non_roots], self._ids[self._root[non_roots]]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable over (``node``, ``other``) edges.

    Roots themselves have no output row. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, which takes a logarithmic number of iterations. Neither step adds
    edges or collects a node's neighbours: each is a min aggregation followed by a skew-aware join.
    """
    larger = F.greatest("node", "other")
    smaller = F.least("node", "other")
    edges = links.filter(larger != smaller).select(
        larger.alias("node"), smaller.alias("root")
    )
    while not _is_star_forest(edges := materialize(edges.distinct())):
        edges = _small_star(_large_star(edges))
    return edges


def _with_smallest_neighbour(edges: DataFrame, of: str, spread_by: str) -> DataFrame:
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root")).toDF(of, "smallest")
    )
    return lookup_join(edges, min_neighbours, of, "left", spread_by=spread_by)


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's smallest neighbour, if smaller."""
    joined = _with_smallest_neighbour(edges, of="root", spread_by="node")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = _with_smallest_neighbour(edges, of="node", spread_by="root")
    return joined.select(source_node.alias("node"), F.col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0


def with_component_id(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each component. Expects one row per ``node``."""
    non_roots = connected_components(links)
    node_roots = non_roots.union(non_roots.select("root", "root").distinct())
    with_roots = materialize(nodes.join(node_roots, "node", "left"))
    component_ids = (
        with_roots.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    isolated = with_roots.filter("root IS NULL").withColumn(
        "component_id", F.col("first_id")
    )
    connected = lookup_join(
        with_roots, materialize(component_ids), "root", spread_by="node"
    )
    return connected.unionByName(isolated).drop("root")
