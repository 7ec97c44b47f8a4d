"""Recursive feature elimination with walk-forward validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame

from turnpoint.ml.classifiers import Classifier
from turnpoint.ml.families import Forest
from turnpoint.ml.folds import Fold
from turnpoint.ml.trials import TRANSITION, metric_sort_key
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import project, union_all
from turnpoint.operators.metrics import area_under_roc
from turnpoint.session import run_concurrently
from turnpoint.storage import materialize

SELECTION_FOREST = Forest(trees=150, depth=12, min_leaf_rows=20, balanced=False)


@dataclass(frozen=True)
class FeatureSet:
    """A selected feature subset and the mean cross-validated AUC for subsets of its size."""

    features: tuple[str, ...]
    mean_auc: float | None


@dataclass(frozen=True)
class RecursiveFeatureElimination:
    """Repeatedly drop a forest's ``step`` least important features until ``fewest`` remain."""

    forest: Forest = SELECTION_FOREST
    step: int = 3
    fewest: int = 10

    def rank_sizes(
        self, df: DataFrame, candidates: Sequence[str], folds: Sequence[Fold]
    ) -> list[FeatureSet]:
        """Return one feature set per subset size, largest first.

        Each fold runs elimination on its own training data, so it evaluates a subset size rather
        than specific features. The returned features come from a separate run on all of ``df``.
        All runs execute concurrently.
        """
        sizes = [
            *range(len(candidates), self.fewest, -self.step),
            min(self.fewest, len(candidates)),
        ]
        subsets, *fold_predictions = run_concurrently(
            df.sparkSession,
            partial(self._survivors, df, candidates, sizes),
            *(
                partial(self._test_scores, df, candidates, sizes, fold)
                for fold in folds
            ),
        )
        auc_df = area_under_roc(
            union_all(fold_predictions), ["size", "test_year"], TRANSITION
        )
        auc_rows = summary_rows(auc_df.filter("auc IS NOT NULL"))

        def mean_auc(size: int) -> float | None:
            fold_aucs = [row["auc"] for row in auc_rows if row["size"] == size]
            return fmean(fold_aucs) if fold_aucs else None

        return [FeatureSet(features, mean_auc(len(features))) for features in subsets]

    def _survivors(
        self, df: DataFrame, candidates: Sequence[str], sizes: Sequence[int]
    ) -> list[tuple[str, ...]]:
        subsets = [tuple(candidates)]
        fit = self.forest.fitter(df, candidates, TRANSITION)
        for size in sizes[1:]:
            subsets.append(_select_top_features(fit(subsets[-1]), size))
        return subsets

    def _test_scores(
        self, df: DataFrame, candidates: Sequence[str], sizes: Sequence[int], fold: Fold
    ) -> DataFrame:
        """Return test predictions per size, materializing each to keep only one forest in memory."""
        fit = self.forest.fitter(fold.train_rows(df), candidates, TRANSITION)
        model, predictions = None, []
        for size in sizes:
            model = fit(_select_top_features(model, size) if model else candidates)
            scored_df = model.predict(fold.test_rows(df), prob_transition=1)
            group_columns = {"size": str(size), "test_year": str(fold.test_year)}
            predictions.append(
                materialize(
                    project(scored_df, TRANSITION, "prob_transition", **group_columns)
                )
            )
        return union_all(predictions)


def select_best_feature_set(feature_sets: Sequence[FeatureSet]) -> FeatureSet:
    """Return the feature set with the highest mean AUC, breaking ties by fewest features."""
    return max(
        feature_sets,
        key=lambda subset: (metric_sort_key(subset.mean_auc), -len(subset.features)),
    )


def _select_top_features(model: Classifier, n_features: int) -> tuple[str, ...]:
    importances = model.importances()
    top_features = sorted(
        model.features, key=lambda feature: (-importances[feature], feature)
    )[:n_features]
    return tuple(feature for feature in model.features if feature in top_features)
