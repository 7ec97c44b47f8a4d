"""Euclidean silhouette scores, computed in tiles of bounded size.

A tile pairs a block of query points (``measured``) with a block of reference points (``against``).
It produces one distance sum per point and cluster, so point pairs are never materialized as rows.
The input has one row per ``labelling`` and ``zip`` with its ``cluster_id`` and ``point``; each
labelling is evaluated independently.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.compute import is_in
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from turnpoint.functions.arithmetic import ratio
from turnpoint.operators.arrays import (
    register_pickle_by_value,
    squared_distances,
    to_matrix,
)
from turnpoint.operators.bounded import create_local_dataframe, summary_rows
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.session import task_count

EXACT_BLOCK_POINTS = 10_000
SHARD_POINTS = 1_024
METHODS = ("estimated", "exact")
REPLICATES = 4

_MEMBER_COLUMNS = ("labelling", "zip", "cluster_id", "point")
_CHUNK_DISTANCES = 1 << 18
# Squared distances below this lose precision in a matrix product and are recomputed directly.
_NEAR_ZERO_THRESHOLD = 1e-4


@dataclass(frozen=True)
class MeanSilhouette:
    """A labelling's mean silhouette score and the standard error of the estimate."""

    value: float
    error: float | None


def exact_silhouettes(
    members_df: DataFrame, block_points: int = EXACT_BLOCK_POINTS
) -> DataFrame:
    """Compute each point's silhouette and mean distances to its own and the nearest other cluster.

    Each pair of blocks is compared once, so memory is bounded but runtime is quadratic in the
    number of points. `estimated_silhouettes` is linear.
    """
    n_points = members_df.count()
    n_blocks = max(1, math.ceil(n_points / block_points))
    block_pairs_df = derive(
        members_df,
        block=f"pmod(xxhash64(zip), {n_blocks})",
        other=f"explode(sequence(0L, {n_blocks - 1}))",
    )
    tile_expr = f"least(block, other) * {n_blocks} + greatest(block, other)"
    query_df = project(
        block_pairs_df.filter("block <= other"), *_MEMBER_COLUMNS, tile=tile_expr
    )
    reference_df = project(
        block_pairs_df.filter("block >= other"),
        *_MEMBER_COLUMNS,
        tile=tile_expr,
        mutual="block > other",
    )
    return _compute_silhouettes(
        query_df,
        reference_df,
        task_count(members_df.sparkSession, n_points * n_blocks, block_points),
    )


def estimated_silhouettes(
    members_df: DataFrame, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Approximate `exact_silhouettes` by comparing each point with one random shard per cluster.

    A cluster of up to ``shard_points`` is a single shard, so results are exact for small inputs.
    Every point is scored and every shard is used equally often, so errors cancel in a cluster mean.
    """
    spark = members_df.sparkSession
    cluster_sizes = summary_rows(
        summarize(members_df, ["labelling", "cluster_id"], n="count(*)")
    )
    point_counts: Counter[int] = Counter()
    for row in cluster_sizes:
        point_counts[row["labelling"]] += row["n"]

    def get_bucket_count(n: int) -> int:
        """Return a power of two, so a cluster's shard count divides the block count evenly."""
        return 1 << (math.ceil(n / shard_points) - 1).bit_length()

    bucket_counts_df = create_local_dataframe(
        spark,
        [
            (
                row["labelling"],
                row["cluster_id"],
                get_bucket_count(row["n"]),
                get_bucket_count(point_counts[row["labelling"]]),
            )
            for row in cluster_sizes
        ],
        "labelling INT, cluster_id INT, shards BIGINT, blocks BIGINT",
    )
    joined_df = members_df.join(
        broadcast(bucket_counts_df), ["labelling", "cluster_id"]
    )
    query_df = project(
        joined_df,
        *_MEMBER_COLUMNS,
        tile="pmod(xxhash64(zip, labelling, 'block'), blocks)",
    )
    target_blocks_expr = (
        "sequence(pmod(xxhash64(zip, labelling, 'shard'), shards), blocks - 1, shards)"
    )
    reference_df = project(
        joined_df,
        *_MEMBER_COLUMNS,
        tile=f"explode({target_blocks_expr})",
        mutual="false",
    )
    n_tile_rows = sum(point_counts[row["labelling"]] for row in cluster_sizes)
    return _compute_silhouettes(
        query_df, reference_df, task_count(spark, n_tile_rows, 8 * shard_points)
    )


def mean_silhouettes(
    members_df: DataFrame, method: str, replicates: int = REPLICATES
) -> dict[int, MeanSilhouette]:
    """Compute each labelling's mean silhouette using one of `METHODS`, regardless of input size.

    An estimate averages ``replicates`` runs on different shards and derives its standard error from
    their spread. With a single run, the error is None.
    """
    if method not in METHODS:
        raise ValueError(f"the silhouette method must be one of {', '.join(METHODS)}")
    if method == "exact":
        scores_df = exact_silhouettes(members_df)
        replicates = 1
        error_expr = "0D"
    else:
        replicated_df = derive(
            members_df, run=f"explode(sequence(0, {replicates - 1}))"
        )
        scores_df = estimated_silhouettes(
            derive(replicated_df, labelling=f"labelling * {replicates} + run")
        )
        error_expr = "stddev_samp(mean) / sqrt(count(*))"
    means_df = summarize(scores_df, ["labelling"], mean="avg(silhouette)")
    pooled_df = derive(means_df, labelling=f"labelling DIV {replicates}")
    stats = summary_rows(
        summarize(pooled_df, ["labelling"], value="avg(mean)", error=error_expr)
    )
    return {row.pop("labelling"): MeanSilhouette(**row) for row in stats}


def _compute_silhouettes(
    measured: DataFrame, against: DataFrame, n_partitions: int
) -> DataFrame:
    tile_key = ("labelling", "tile")
    # Both sides derive from the same DataFrame; toDF avoids ambiguous column references.
    measured, against = (
        df.toDF(*df.columns).repartition(n_partitions, *tile_key).groupBy(*tile_key)
        for df in (measured, against)
    )
    sums_df = measured.cogroup(against).applyInArrow(
        _distance_sums,
        "labelling INT, zip STRING, cluster_id INT, other_id INT, total DOUBLE, n BIGINT",
    )
    point_key = ("labelling", "zip", "cluster_id")
    means_df = summarize(
        sums_df, [*point_key, "other_id"], distance=ratio("sum(total)", "sum(n)")
    )
    distances_df = summarize(
        means_df,
        point_key,
        own_distance="max(IF(other_id = cluster_id, distance, NULL))",
        other_distance="min(IF(other_id != cluster_id, distance, NULL))",
    )
    score_expr = ratio(
        "other_distance - own_distance", "greatest(own_distance, other_distance)"
    )
    return derive(distances_df, silhouette=f"coalesce({score_expr}, 0D)")


def _distance_sums(measured: pa.Table, against: pa.Table) -> pa.Table:
    """Return the sum and count of distances per query point and reference cluster in a tile.

    If ``against`` is flagged ``mutual``, also return the sums in the reverse direction.
    """
    is_mutual = any(against["mutual"][:1].to_pylist())
    (_, query_one_hot), (_, reference_one_hot) = _one_hot_membership(
        measured
    ), _one_hot_membership(against)
    totals = np.zeros((len(query_one_hot), reference_one_hot.shape[1]))
    reverse_totals = np.zeros((len(reference_one_hot), query_one_hot.shape[1]))
    if totals.size:
        query_points = to_matrix(measured["point"])
        reference_points = to_matrix(against["point"])
        chunk_size = max(1, _CHUNK_DISTANCES // len(reference_points))
        for start in range(0, len(query_points), chunk_size):
            chunk = slice(start, start + chunk_size)
            distances = _distances(query_points[chunk], reference_points)
            totals[chunk] = distances @ reference_one_hot
            if is_mutual:
                reverse_totals += distances.T @ query_one_hot[chunk]
    sums = _distance_sums_to_table(measured, against, totals)
    return (
        pa.concat_tables(
            [sums, _distance_sums_to_table(against, measured, reverse_totals)]
        )
        if is_mutual
        else sums
    )


def _one_hot_membership(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cluster IDs and a one-hot membership matrix with one row per point."""
    cluster_ids, cluster_indices = np.unique(
        members["cluster_id"].to_numpy(), return_inverse=True
    )
    return cluster_ids, np.eye(len(cluster_ids))[cluster_indices]


def _distance_sums_to_table(
    measured: pa.Table, against: pa.Table, totals: np.ndarray
) -> pa.Table:
    cluster_ids, membership = _one_hot_membership(against)
    in_reference = is_in(measured["zip"], against["zip"].combine_chunks()).to_numpy()
    is_own_cluster = measured["cluster_id"].to_numpy()[:, None] == cluster_ids
    counts = membership.sum(axis=0).astype(np.int64) - (
        is_own_cluster & in_reference[:, None]
    )
    row_indices = np.repeat(np.arange(measured.num_rows), len(cluster_ids))
    return (
        measured.select(["labelling", "zip", "cluster_id"])
        .take(row_indices)
        .append_column("other_id", pa.array(np.tile(cluster_ids, measured.num_rows)))
        .append_column("total", pa.array(totals.ravel()))
        .append_column("n", pa.array(counts.ravel()))
    )


def _distances(points: np.ndarray, reference_points: np.ndarray) -> np.ndarray:
    sq_distances = squared_distances(points, reference_points)
    rows, columns = np.divmod(
        np.flatnonzero(sq_distances < _NEAR_ZERO_THRESHOLD), len(reference_points)
    )
    sq_distances[rows, columns] = np.square(
        points[rows] - reference_points[columns]
    ).sum(axis=1)
    return np.sqrt(sq_distances, out=sq_distances)


register_pickle_by_value(__name__)
