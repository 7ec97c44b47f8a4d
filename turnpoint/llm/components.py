"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in component size, regardless of diameter. Each step is a
min aggregation, which Spark partially computes before the shuffle, and a join, whose skewed
partitions Spark splits for high-degree nodes. No task collects a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnpoint.operators.frames import explode_variants, project, summarize
from turnpoint.storage import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` holds edges between ``one`` and ``other``. Roots and isolated nodes are omitted.
    """
    directed_edges = project(
        pairs, node="greatest(one, other)", root="least(one, other)"
    )
    edges = materialize(directed_edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        {"centre": "node", "neighbour": "root"},
        {"centre": "root", "neighbour": "node"},
    ]
    return explode_variants(edges, [], directions)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = summarize(
        _symmetrize_edges(edges), ["centre"], degree="count(*)", least="min(neighbour)"
    )
    return nodes.filter("least < centre AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = summarize(edges, ["node"], lowest="min(root)").withColumnRenamed(
        "node", "root"
    )
    return project(
        edges.join(min_roots, "root", "left"), "node", root="coalesce(lowest, root)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(summarize(edges, ["node"], lowest="min(root)"), "node")
    return project(
        joined, node="IF(root = lowest, node, root)", root="lowest"
    ).distinct()
