"""Split and scale the modelling set, and fit the linear baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import KEY, LABELS, exclude_columns
from turnpoint.functions.scores import predicted_label
from turnpoint.ml.families import Logistic
from turnpoint.ml.folds import ALL_FOLDS, MAIN_FOLD, Fold, assign_folds
from turnpoint.ml.trials import TRANSITION
from turnpoint.operators.bounded import create_local_dataframe
from turnpoint.operators.frames import project, stack, summarize
from turnpoint.operators.scaling import WINSOR_TAIL, apply_scales, fit_scales
from turnpoint.plans.features import MODELING_FEATURES, NATIONAL_FEATURES
from turnpoint.plans.study import Source, Study
from turnpoint.storage import Store

__all__ = ["walk_forward_folds", "winsorized_scaling", "logistic_transition_model"]


def walk_forward_folds(
    spark: SparkSession, source: Source, *, folds: Sequence[Fold] = ALL_FOLDS
) -> DataFrame:
    """Assign the labelled rows to expanding training windows, each followed by a test year."""
    labels = Study.of(spark, source).modeling_labels
    return project(assign_folds(labels, folds), "test_year", *KEY, "role", *LABELS)


def winsorized_scaling(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    fold: Fold = MAIN_FOLD,
) -> DataFrame:
    """Winsorize and standardise features, fitting on the training set only, and write both splits.

    Returns each feature's clip bounds, scaling parameters and scaled test set statistics.
    """
    df = Study.of(spark, source).modeling_set
    scales = fit_scales(fold.train_rows(df), MODELING_FEATURES, tail=WINSOR_TAIL)
    scaled = apply_scales(df, scales)
    splits = Store(spark, output_dir).write_all(
        {
            "scaled_train_rows": fold.train_rows(scaled),
            "scaled_test_rows": fold.test_rows(scaled),
        }
    )
    test_stats = summarize(
        stack(splits["scaled_test_rows"], [], MODELING_FEATURES),
        ["feature"],
        test_mean="avg(value)",
        test_min="min(value)",
        test_max="max(value)",
    )
    scaling_params = create_local_dataframe(
        spark,
        [(feature, s.low, s.high, s.center, s.spread) for feature, s in scales.items()],
        "feature STRING, clip_low DOUBLE, clip_high DOUBLE, center DOUBLE, spread DOUBLE",
    )
    return scaling_params.join(test_stats, "feature", "left")


def logistic_transition_model(
    spark: SparkSession, source: Source, *, fold: Fold = MAIN_FOLD
) -> DataFrame:
    """Score the test year with class-balanced logistic regression on winsorized local features."""
    df = Study.of(spark, source).modeling_set
    features = exclude_columns(MODELING_FEATURES, NATIONAL_FEATURES)
    model = Logistic(winsorized=True).fit(fold.train_rows(df), features, TRANSITION)
    scored_df = model.predict(fold.test_rows(df), prob_transition=1)
    return project(
        scored_df,
        *KEY,
        TRANSITION,
        "prob_transition",
        predicted=predicted_label("prob_transition"),
    )
