"""Divisive hierarchical clustering, which avoids agglomerative clustering's pairwise distances."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from turnpoint.ml.kmeans import Clustering, run_kmeans, select_best_clustering
from turnpoint.operators.frames import derive, union_all
from turnpoint.session import map_concurrently
from turnpoint.storage import materialize

SPLIT_STARTS = 10


@dataclass
class _ClusterNode:
    points: DataFrame
    size: int
    rank: float = 0.0
    halves: Clustering | None = None

    def gain(self) -> float:
        """Return the reduction in within-cluster sum of squares from splitting this node."""
        if self.halves is None:
            return 0.0
        left_mean, right_mean = self.halves.means
        return (
            self.halves.sizes.prod(dtype=float)
            / self.size
            * np.square(left_mean - right_mean).sum()
        )


def run_bisecting_kmeans(points: DataFrame, k: int, sort_dimension: int) -> DataFrame:
    """Add ``cluster_id`` by repeatedly bisecting the cluster with the highest split gain.

    Clusters are numbered by their mean in ``sort_dimension``. The result has fewer than ``k``
    clusters only if there are fewer than ``k`` distinct points.
    """

    def find_best_split(node: _ClusterNode) -> None:
        node.halves = select_best_clustering(
            run_kmeans(node.points, {2: SPLIT_STARTS})[2]
        )

    leaves = [_ClusterNode(points, points.count())]
    while len(leaves) < k:
        pending = [node for node in leaves if node.halves is None and node.size > 1]
        map_concurrently(points.sparkSession, find_best_split, pending)
        parent = max(leaves, key=_ClusterNode.gain)
        if not parent.gain():
            break
        leaves = [node for node in leaves if node is not parent]
        assignments = materialize(parent.halves.assign(parent.points).drop("distance"))
        for child_id, (size, mean) in enumerate(
            zip(parent.halves.sizes, parent.halves.means)
        ):
            child_points = assignments.filter(f"cluster_id = {child_id}").drop(
                "cluster_id"
            )
            leaves.append(_ClusterNode(child_points, size, mean[sort_dimension]))
    sorted_leaves = sorted(leaves, key=lambda node: node.rank)
    return union_all(
        derive(node.points, cluster_id=str(i)) for i, node in enumerate(sorted_leaves)
    )
