"""K-means with multiple initialisations and values of k, trained in shared passes over the data.

MLlib fits one initialisation at a time, so the best of 20 for eleven values of k would scan the
points thousands of times. Here each pass runs one iteration of every unconverged run: tasks reduce
their points to per-cluster sums, and only those sums are sent over the network. Input rows have a
``zip`` and a ``point`` array of standardised values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from turnpoint.errors import DataError
from turnpoint.functions.literals import literal
from turnpoint.ml.families import SEED
from turnpoint.operators.arrays import register_pickle_by_value, squared_distances
from turnpoint.operators.frames import derive, derive_once, project
from turnpoint.session import task_count

MAX_ITERATIONS = 500
# A run has converged when the sum of its squared centre shifts falls below this.
TOLERANCE = 1e-4

_SEED_CANDIDATES = 4
_MIN_TASK_POINTS = 2_000
_BLOCK_POINTS = 4_096
# With more tasks than this, partial results are merged on the executors first.
_FAN_IN = 32
# Also merge on the executors if the driver would otherwise receive more values than this.
_MAX_DIRECT_REDUCE_VALUES = 16_384

# A batch of points: their hashed keys and a matrix with one row per point.
_Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Clustering:
    """A k-means result: ``centres`` assign points; ``means`` and ``sizes`` describe the clusters."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float

    def ordered_by(self, dimension: int) -> Clustering:
        """Renumber the clusters by their mean in one dimension, empty clusters last."""
        return self.ordered_along(np.eye(self.means.shape[1])[dimension])

    def ordered_along(self, axis: np.ndarray) -> Clustering:
        """Renumber the clusters by their mean projected onto ``axis``, empty clusters last."""
        order = np.lexsort((self.means @ axis, self.sizes == 0))
        return Clustering(
            self.centres[order], self.means[order], self.sizes[order], self.inertia
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cluster_id`` and its ``distance`` to that cluster's mean."""
        assigned_df = _with_nearest_cluster(points, literal(self.centres.tolist()))
        mean_expr = f"{literal(self.means.tolist())}[cluster_id]"
        return derive(
            assigned_df, distance=f"sqrt({_squared_distance_expr(mean_expr)})"
        )


def assign_clusters(
    points: DataFrame, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Return a row per point and clustering, with ``cluster_id`` and the key as ``labelling``."""
    centres_expr = literal(
        [clustering.centres.tolist() for clustering in clusterings.values()]
    )
    keys_expr = f"posexplode({literal(list(clusterings))}) AS (place, labelling)"
    return _with_nearest_cluster(
        points.selectExpr("*", keys_expr), f"{centres_expr}[place]"
    ).drop("place")


def run_kmeans(
    points: DataFrame,
    starts: Mapping[int, int],
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, list[Clustering]]:
    """Run k-means from ``starts[k]`` k-means++ initialisations for each k; return the runs by k."""
    if not starts:
        return {}
    with _cached_blocks(points) as blocks:
        # k-means++ picks centres sequentially, so the first k are a valid initialisation for any k.
        initial_centres = _init_centres(blocks, max(starts.values()), max(starts), seed)
        active_runs = {
            (k, start): initial_centres[start, :k]
            for k in starts
            for start in range(starts[k])
        }
        results: dict[tuple[int, int], Clustering] = {}
        for _ in range(max_iterations):
            results |= zip(active_runs, _lloyd_step(blocks, list(active_runs.values())))
            active_runs = {
                run: results[run].means
                for run, centres in active_runs.items()
                if np.square(results[run].means - centres).sum() > TOLERANCE
            }
            if not active_runs:
                break
    return {k: [results[k, start] for start in range(starts[k])] for k in starts}


def select_best_clustering(runs: Iterable[Clustering]) -> Clustering:
    """Return the run with the fewest empty clusters, breaking ties by lowest inertia."""
    return min(runs, key=lambda run: ((run.sizes == 0).sum(), run.inertia))


@contextmanager
def _cached_blocks(points: DataFrame) -> Iterator[RDD[_Block]]:
    """Yield the points as NumPy blocks cached on the executors between passes.

    Uses an RDD because a DataFrame would be replanned and converted to Arrow on every pass.
    Partitioning and sorting by key makes recomputation of a lost block deterministic.
    """

    def to_blocks(rows: Iterable[Row]) -> Iterator[_Block]:
        for chunk in batched(rows, _BLOCK_POINTS):
            keys, vectors = zip(*chunk)
            yield np.array(keys, np.int64).view(np.uint64), np.array(vectors)

    n_points = points.count()
    if not n_points:
        raise DataError("there are no points to cluster")
    n_partitions = task_count(points.sparkSession, n_points, _MIN_TASK_POINTS)
    keyed_df = project(points, key="xxhash64(zip)", point="point")
    partitioned_df = keyed_df.repartition(n_partitions, "key").sortWithinPartitions(
        "key"
    )
    blocks = partitioned_df.rdd.mapPartitions(to_blocks)
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def _init_centres(blocks: RDD[_Block], starts: int, k: int, seed: int) -> np.ndarray:
    """Run greedy k-means++: sample candidates by squared distance and keep the lowest-cost one."""
    rng = np.random.default_rng(seed)

    def sample(chosen: Sequence[Sequence], n_candidates: int) -> np.ndarray:
        salts = rng.integers(1 << 63, size=(starts, n_candidates), dtype=np.uint64)
        result_size = salts.size * np.shape(chosen)[-1]
        return _aggregate_blocks(
            blocks,
            partial(_sample_candidates, chosen, salts),
            _merge_candidate_samples,
            result_size,
        )[:, :, 1:]

    centres = sample([()] * starts, 1)
    for _ in range(k - 1):
        candidates = sample(centres, _SEED_CANDIDATES)
        best_idx = _aggregate_blocks(
            blocks, partial(_candidate_costs, centres, candidates), np.add
        ).argmin(axis=1)
        centres = np.concatenate(
            [centres, candidates[np.arange(starts), best_idx][:, None]], axis=1
        )
    return centres


def _lloyd_step(
    blocks: RDD[_Block], runs: Sequence[np.ndarray]
) -> Iterator[Clustering]:
    end_offsets = np.cumsum([len(centres) for centres in runs])
    totals = _aggregate_blocks(
        blocks, partial(_cluster_sums, runs), np.add, sum(map(np.size, runs))
    )
    for centres, run_totals in zip(runs, np.split(totals, end_offsets[:-1])):
        sizes = run_totals[:, 0]
        sum_squares = run_totals[:, 1]
        sums = run_totals[:, 2:]
        means = np.where(
            sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres
        )
        inertia = max(float(sum_squares.sum() - (sums * means).sum()), 0.0)
        yield Clustering(centres, means, sizes.astype(np.int64), inertia)


def _aggregate_blocks(
    blocks: RDD[_Block],
    map_func: Callable[[_Block], np.ndarray],
    reduce_func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    result_size: int = 0,
) -> np.ndarray:
    """Map and tree-reduce the blocks; ``result_size`` estimates the values per partial result."""

    def reduce_partition(
        partition_id: int, partials: Iterator[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for first in partials:
            yield partition_id, reduce(reduce_func, partials, first)

    def reduce_in_order(
        partition_id: int, keyed_partials: Iterable[tuple]
    ) -> Iterator[tuple[int, np.ndarray]]:
        return reduce_partition(
            partition_id, (value for _, value in sorted(keyed_partials))
        )

    partials, n_partitions = (
        blocks.map(map_func).mapPartitionsWithIndex(reduce_partition),
        blocks.getNumPartitions(),
    )
    while n_partitions > _FAN_IN or (
        n_partitions > 1 and n_partitions * result_size > _MAX_DIRECT_REDUCE_VALUES
    ):
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partials = partials.partitionBy(n_partitions, int).mapPartitionsWithIndex(
            reduce_in_order
        )
    return partials.values().reduce(reduce_func)


def _sample_candidates(
    chosen: Sequence[Sequence], salts: np.ndarray, block: _Block
) -> np.ndarray:
    """Return a sampling priority and the sampled point for each initialisation and candidate.

    This is weighted sampling: each point gets an exponential priority whose rate is its squared
    distance to the nearest chosen centre, and the lowest priority is selected. Random values come
    from a hash of the point's key, so they are deterministic across partitionings and retries.
    """
    keys, points = block
    samples = np.empty((*salts.shape, 1 + points.shape[1]))
    for start, centres in enumerate(chosen):
        weights = (
            squared_distances(points, centres).min(axis=1)
            if len(centres)
            else np.ones(len(points))
        )
        priorities = (
            -np.log(_bits_to_uniform(keys[:, None] ^ salts[start]))
            / np.maximum(weights, 1e-200)[:, None]
        )
        samples[start] = np.column_stack(
            [priorities.min(axis=0), points[priorities.argmin(axis=0)]]
        )
    return samples


def _merge_candidate_samples(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.where(one[..., :1] <= other[..., :1], one, other)


def _candidate_costs(
    chosen: np.ndarray, candidates: np.ndarray, block: _Block
) -> np.ndarray:
    """Return the sum of squared distances if each candidate were added, per initialisation."""
    _, points = block
    costs = np.empty(candidates.shape[:2])
    for start, centres in enumerate(chosen):
        min_sq_distances = squared_distances(points, centres).min(axis=1, keepdims=True)
        costs[start] = np.minimum(
            min_sq_distances, squared_distances(points, candidates[start])
        ).sum(axis=0)
    return costs


def _cluster_sums(runs: Sequence[np.ndarray], block: _Block) -> np.ndarray:
    """Return the point count, sum of squared norms and vector sum for each cluster of each run."""
    _, points = block
    summands = np.column_stack(
        [np.ones(len(points)), np.square(points).sum(axis=1), points]
    )
    sums = []
    for centres in runs:
        nearest = (points @ centres.T - np.square(centres).sum(axis=1) / 2).argmax(
            axis=1
        )
        sums.append(
            (nearest == np.arange(len(centres))[:, None]).astype(float) @ summands
        )
    return np.concatenate(sums)


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map 64-bit words into (0, 1) with the SplitMix64 finaliser."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return ((bits >> np.uint64(12)) + 0.5) / (1 << 52)


def _with_nearest_cluster(points: DataFrame, centres_expr: str) -> DataFrame:
    sq_distances_expr = (
        f"transform({centres_expr}, centre -> {_squared_distance_expr('centre')})"
    )
    nearest_expr = "int(array_position(squares, array_min(squares)) - 1)"
    return derive(
        derive_once(points, squares=sq_distances_expr), cluster_id=nearest_expr
    ).drop("squares")


def _squared_distance_expr(other: str) -> str:
    return f"aggregate(zip_with(point, {other}, (a, b) -> a - b), 0D, (total, d) -> total + d * d)"


register_pickle_by_value(__name__)
