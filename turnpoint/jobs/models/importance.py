"""Feature importance and feature selection jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turnpoint.functions.literals import literal
from turnpoint.jobs.models.comparison import (
    ALL_INPUTS,
    FAMILIES,
    LOCAL_INPUTS,
    RESEARCH_BOOSTING,
)
from turnpoint.ml.families import Boosting, ModelFamily, Forest, Logistic
from turnpoint.ml.folds import MAIN_FOLD, PRODUCTION_FOLDS, Fold
from turnpoint.ml.permutation import REPEATS, auc_drops
from turnpoint.ml.selection import RecursiveFeatureElimination, select_best_feature_set
from turnpoint.ml.trials import TRANSITION, Trial, select_best_result, run_trials
from turnpoint.operators.bounded import create_local_dataframe
from turnpoint.operators.frames import derive, project
from turnpoint.plans.features import MONTHLY_FEATURES
from turnpoint.plans.study import Source, Study
from turnpoint.session import map_concurrently
from turnpoint.storage import Store

__all__ = [
    "feature_importance_ranks",
    "permutation_importance",
    "recursive_feature_selection",
]


def feature_importance_ranks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    forest: Forest = Forest(),
    boosting: Boosting = RESEARCH_BOOSTING,
    fold: Fold = MAIN_FOLD,
) -> DataFrame:
    """Rank features by importance in both tree models, alongside logistic regression weights."""
    train_df = fold.train_rows(Study.of(spark, source).segmented_set)
    model_importances = map_concurrently(
        spark,
        lambda family: family.fit(train_df, ALL_INPUTS, TRANSITION).importances(),
        (forest, boosting, Logistic()),
    )
    importances = create_local_dataframe(
        spark,
        [
            (feature, *(scores[feature] for scores in model_importances))
            for feature in ALL_INPUTS
        ],
        "feature STRING, rf_importance DOUBLE, gb_importance DOUBLE, lr_importance DOUBLE",
    )
    ranked_df = derive(
        importances,
        rf_rank=_mean_rank("rf_importance"),
        gb_rank=_mean_rank("gb_importance"),
    )
    return Store(spark, output_dir).write(
        "feature_importance", derive(ranked_df, avg_rank="(rf_rank + gb_rank) / 2")
    )


def permutation_importance(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    families: Sequence[ModelFamily] = FAMILIES,
    fold: Fold = MAIN_FOLD,
    repeats: int = REPEATS,
) -> DataFrame:
    """Compute the drop in the best model's test AUC when each local feature is permuted."""
    df = Study.of(spark, source).segmented_set
    best = select_best_result(
        run_trials(df, [Trial(family, LOCAL_INPUTS, fold) for family in families])
    )
    importances = project(
        auc_drops(best.model, fold.test_rows(df), TRANSITION, best.auc, repeats),
        "feature",
        model=literal(best.trial.family.name),
        baseline_auc=f"double({literal(best.auc)})",
        importance="importance",
        importance_std="importance_std",
        is_negative="importance < 0",
    )
    return Store(spark, output_dir).write("permutation_importance", importances)


def recursive_feature_selection(
    spark: SparkSession,
    source: Source,
    *,
    elimination: RecursiveFeatureElimination = RecursiveFeatureElimination(),
    folds: Sequence[Fold] = PRODUCTION_FOLDS,
) -> DataFrame:
    """Select monthly features by recursive feature elimination with walk-forward validation."""
    labelled_df = Study.of(spark, source).training_rows(MONTHLY_FEATURES)
    feature_sets = elimination.rank_sizes(labelled_df, MONTHLY_FEATURES, folds)
    best = select_best_feature_set(feature_sets)
    rows = [
        (
            len(candidate.features),
            candidate.mean_auc,
            sorted(candidate.features),
            candidate is best,
        )
        for candidate in feature_sets
    ]
    return create_local_dataframe(
        spark,
        rows,
        "n_features INT, mean_auc DOUBLE, features ARRAY<STRING>, chosen BOOLEAN",
    )


def _mean_rank(importance: str) -> str:
    """Build a SQL expression for the descending rank, giving ties their average rank."""
    desc_window = f"OVER (ORDER BY {importance} DESC)"
    return f"(rank() {desc_window} + count(*) {desc_window}) / 2"
