"""Exact Shapley values of a boosted model, in log-odds.

A tree is a sum over its leaves and Shapley values are additive, so they can be computed per leaf
over the few features on its path. A feature in the coalition weights the leaf by whether the row
meets its condition; any other feature weights it by the fraction of training rows that took the
branch. A leaf's contributions therefore depend only on which of its conditions the row meets.
They are precomputed for every combination and summed over neighbouring leaves, which share splits,
so explaining a row takes one lookup per leaf group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from turnpoint.columns import KEY
from turnpoint.errors import DataError
from turnpoint.functions.literals import literal
from turnpoint.ml.classifiers import EnsembleClassifier, feature_array
from turnpoint.operators.arrays import register_pickle_by_value, to_matrix, to_vectors
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import project
from turnpoint.storage import scratch_folder

# The lookup tables grow fourfold with each level of tree depth.
MAX_DEPTH = 6
# A group's split outcomes must fit in a one-byte bitmask.
_MAX_GROUP_SPLITS = 8


class PathCondition(NamedTuple):
    """A path's bounds on one feature, ``low < value <= high``, and the fraction of rows passing."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's contribution to the log-odds and its path conditions, keyed by feature index."""

    value: float
    conditions: Mapping[int, PathCondition]


class LeafGroup(NamedTuple):
    """Per-feature contributions of a group of leaves, indexed by a bitmask of split outcomes.

    ``questions`` holds the (feature, threshold) splits. Bit n is set when the feature value is at
    most the threshold of split n.
    """

    questions: Sequence[tuple[int, float]]
    credits: Mapping[int, np.ndarray]


@dataclass(frozen=True)
class LeafTables:
    """Contribution lookup tables for all leaves, and the log-odds of the empty coalition."""

    groups: Sequence[LeafGroup]
    base_value: float

    def explain(self, matrix: np.ndarray) -> np.ndarray:
        """Return the Shapley values for each row of a feature matrix."""
        values = np.ascontiguousarray(matrix.T)
        phi = np.zeros_like(values)
        evaluate_split = cache(
            lambda feature, threshold: (values[feature] <= threshold).view(np.uint8)
        )
        for splits, contributions in self.groups:
            bitmask = np.zeros(len(matrix), np.uint8)
            for split in reversed(splits):
                bitmask += bitmask + evaluate_split(*split)
            bitmask = bitmask.astype(np.intp)
            for feature, contribution in contributions.items():
                phi[feature] += contribution.take(bitmask)
        return phi.T


def with_shapley_values(df: DataFrame, model: EnsembleClassifier) -> DataFrame:
    """Add ``shap_<feature>`` for each feature of a binary boosted model, and ``shap_base``."""
    tables = build_leaf_tables(list(extract_leaves(df.sparkSession, model)))

    @arrow_udf("ARRAY<DOUBLE>")
    def explain(inputs: pa.Array) -> pa.Array:
        return to_vectors(tables.explain(to_matrix(inputs)))

    shap_columns = {
        f"shap_{feature}": f"phi[{idx}]" for idx, feature in enumerate(model.features)
    }
    shap_df = df.withColumn("phi", explain(feature_array(model.features)))
    return project(
        shap_df, *df.columns, **shap_columns, shap_base=literal(tables.base_value)
    )


def shapley_table(df: DataFrame, model: EnsembleClassifier) -> DataFrame:
    """Return only the ZIP-month key columns and the Shapley values for each row."""
    features_df = project(df, *KEY, *model.features)
    return with_shapley_values(features_df, model).drop(*model.features)


def extract_leaves(spark: SparkSession, model: EnsembleClassifier) -> Iterator[Leaf]:
    """Yield the leaves of all trees from the saved MLlib model, which has per-node row counts."""
    if len(model.classes) != 2:
        raise DataError(f"log-odds need two classes, but the model has {model.classes}")
    if model.models[0].getMaxDepth() > MAX_DEPTH:
        raise ValueError(
            f"only boosted models up to depth {MAX_DEPTH} can be explained"
        )
    (ensemble,) = model.models
    path = f"{scratch_folder(spark)}/model"
    ensemble.write().session(spark).save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = {
        (node["treeID"], node["id"]): node
        for node in summary_rows(nodes_df, ensemble.totalNumNodes)
    }
    for tree_id, weight in enumerate(ensemble.treeWeights):
        # MLlib's margin is half the log-odds.
        yield from _iter_subtree_leaves(nodes, nodes[tree_id, 0], 2 * weight, {})


def build_leaf_tables(leaves: list[Leaf]) -> LeafTables:
    """Precompute each leaf's Shapley values for every combination of satisfied conditions.

    Leaves with fewer conditions are padded with always-true conditions.
    """
    n_slots = max(1, *(len(leaf.conditions) for leaf in leaves))
    fractions = np.ones((len(leaves), n_slots))
    for leaf_idx, leaf in enumerate(leaves):
        for slot, condition in enumerate(leaf.conditions.values()):
            fractions[leaf_idx, slot] = condition.share
    values = np.array([leaf.value for leaf in leaves])

    satisfied = (np.arange(1 << n_slots) >> np.arange(n_slots)[:, None]) & 1
    contributions = np.zeros((len(leaves), n_slots, 1 << n_slots))
    for slot in range(n_slots):
        other_slots = [other for other in range(n_slots) if other != slot]
        for size in range(n_slots):
            weight = 1 / (n_slots * math.comb(n_slots - 1, size))
            for coalition in map(list, combinations(other_slots, size)):
                excluded = [other for other in other_slots if other not in coalition]
                path_prob = np.outer(
                    fractions[:, excluded].prod(axis=1),
                    satisfied[coalition].prod(axis=0),
                )
                contributions[:, slot] += weight * path_prob
        contributions[:, slot] *= values[:, None] * (
            satisfied[slot] - fractions[:, [slot]]
        )
    return LeafTables(
        _group_leaves(leaves, contributions), float(values @ fractions.prod(axis=1))
    )


def _group_leaves(leaves: Sequence[Leaf], contributions: np.ndarray) -> list[LeafGroup]:
    """Group consecutive leaves whose splits fit in one bitmask and sum their contributions."""
    outcomes = (
        np.arange(1 << _MAX_GROUP_SPLITS) >> np.arange(_MAX_GROUP_SPLITS)[:, None]
    ) & 1
    groups: list[LeafGroup] = []
    for (_, conditions), leaf_contributions in zip(leaves, contributions):
        bounds = [
            (feature, low, high) for feature, (low, high, _) in conditions.items()
        ]
        leaf_splits = [
            (f, t) for f, *thresholds in bounds for t in thresholds if math.isfinite(t)
        ]
        if not groups or len({*groups[-1].questions, *leaf_splits}) > _MAX_GROUP_SPLITS:
            groups.append(LeafGroup([], {}))
        splits, sums = groups[-1]
        splits += [split for split in leaf_splits if split not in splits]
        goes_left = dict(zip(splits, outcomes))
        padding_bits = leaf_contributions.shape[1] - (1 << len(bounds))
        satisfied_mask = np.full_like(outcomes[0], padding_bits)
        for slot, (feature, low, high) in enumerate(bounds):
            satisfied_mask |= (
                goes_left.get((feature, high), 1) & ~goes_left.get((feature, low), 0)
            ) << slot
        for feature, contribution in zip(conditions, leaf_contributions):
            sums[feature] = sums.get(feature, 0) + contribution[satisfied_mask]
    return groups


def _iter_subtree_leaves(
    nodes: Mapping[tuple[int, int], Any],
    node: Any,
    weight: float,
    path: Mapping[int, PathCondition],
) -> Iterator[Leaf]:
    if node["leftChild"] < 0:
        yield Leaf(weight * node["prediction"], path)
        return
    feature, (threshold,) = (
        node["split"]["featureIndex"],
        node["split"]["leftCategoriesOrThreshold"],
    )
    left, right = (
        nodes[node["treeID"], node[side]] for side in ("leftChild", "rightChild")
    )
    low, high, fraction = path.get(feature, PathCondition())
    fraction_per_row = fraction / (left["rawCount"] + right["rawCount"])
    for child, bounds in (
        (left, (low, min(high, threshold))),
        (right, (max(low, threshold), high)),
    ):
        condition = PathCondition(*bounds, fraction_per_row * child["rawCount"])
        yield from _iter_subtree_leaves(
            nodes, child, weight, {**path, feature: condition}
        )


register_pickle_by_value(__name__)
