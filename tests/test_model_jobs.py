"""End-to-end tests for the model jobs: returned rows, stored outputs and holdout accuracy.

The jobs run with small ensembles, which must meet the same accuracy thresholds as full-size ones.
"""

import logging
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from turnpoint.columns import DIRECTION_PROBABILITIES, exclude_columns
from turnpoint.jobs.models import (
    importance,
    preparation,
)
from turnpoint.ml.families import Boosting, Forest, Logistic
from turnpoint.ml.selection import RecursiveFeatureElimination
from turnpoint.plans.features import (
    ANNUAL_FEATURES,
    MODELING_FEATURES,
    NATIONAL_FEATURES,
)
from turnpoint.sources.tables import ISSUED_SCORES

BOOSTING = Boosting(trees=10, learning_rate=0.2)
FOREST = Forest(trees=12, depth=6, min_leaf_rows=10)
FAMILIES = (Logistic(), FOREST, BOOSTING)
ELIMINATION = RecursiveFeatureElimination(FOREST, step=30)


@pytest.fixture(scope="module")
def labelled(sql):
    pdf = sql["modeling_set"].to_pandas()
    return pdf.assign(year=[month.year for month in pdf.month])


@pytest.fixture(scope="module")
def scorable(sql):
    complete_pdf = sql["model_features"].to_pandas().dropna()
    recent_pdf = complete_pdf[complete_pdf.month.astype(str) >= "2019-06"]
    return recent_pdf.merge(sql.run("FROM zip_segments").to_pandas())


def keys(pdf):
    return sorted(zip(pdf.zip, pdf.month))


def assert_consistent_forecasts(scored_pdf):
    probabilities = scored_pdf[list(DIRECTION_PROBABILITIES)].to_numpy()
    assert not scored_pdf.isna().any().any()
    assert (probabilities >= 0).all() and probabilities.sum(axis=1) == pytest.approx(1)
    assert (scored_pdf.pred_direction == probabilities.argmax(axis=1) - 1).all()
    assert (scored_pdf.net_direction == scored_pdf.prob_up - scored_pdf.prob_down).all()


def test_default_hyperparameters_match_production():
    assert Boosting() == Boosting(
        300, learning_rate=0.05, depth=4, subsample=0.8, min_leaf_rows=20, seed=42
    )
    assert RecursiveFeatureElimination() == RecursiveFeatureElimination(
        Forest(150, depth=12, min_leaf_rows=20, balanced=False), 3, 10
    )
    assert Forest().trees == 300


def test_scaled_rows_are_stored_with_keys_and_labels(
    spark, study, labelled, out, store
):
    preparation.winsorized_scaling(spark, study, out)
    train_pdf, test_pdf = (
        store.read(f"scaled_{split}_rows").toPandas() for split in ("train", "test")
    )
    assert keys(train_pdf) == keys(labelled[labelled.year <= 2020])
    expected_test_pdf = labelled[labelled.year == 2021]
    assert (
        test_pdf.transition_next_12m.sum()
        == expected_test_pdf.transition_next_12m.sum()
    )
    assert train_pdf[list(MODELING_FEATURES)].std(ddof=0).tolist() == pytest.approx(
        [1] * 70
    )


def test_logistic_model_matches_newtons_method_solution(spark, study, labelled):
    features_pdf = labelled[list(exclude_columns(MODELING_FEATURES, NATIONAL_FEATURES))]
    is_train = labelled.year <= 2020
    clipped_pdf = features_pdf.clip(
        features_pdf[is_train].quantile(0.01),
        features_pdf[is_train].quantile(0.99),
        axis=1,
    )
    design_matrix = (
        (clipped_pdf - clipped_pdf[is_train].mean()) / clipped_pdf[is_train].std(ddof=0)
    ).assign(one=1)
    x = design_matrix[is_train].to_numpy()
    y = labelled.transition_next_12m[is_train].to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * 68 + [0.0])
    beta = np.zeros(69)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * weights * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)
    expected_pdf = labelled.assign(optimum=1 / (1 + np.exp(-design_matrix @ beta)))[
        labelled.year == 2021
    ]

    joined_pdf = (
        preparation.logistic_transition_model(spark, study)
        .toPandas()
        .merge(expected_pdf)
    )
    assert len(joined_pdf) == len(expected_pdf)
    assert (joined_pdf.prob_transition - joined_pdf.optimum).abs().max() < 0.005
    assert (joined_pdf.predicted == (joined_pdf.prob_transition >= 0.5)).all()


def test_tied_feature_importances_get_average_rank(spark, study):
    ranked_df = importance.feature_importance_ranks(
        spark, study, forest=FOREST, boosting=BOOSTING
    )
    ranked_pdf = ranked_df.toPandas()
    assert len(ranked_pdf) == 71 and ranked_pdf.gb_importance.duplicated().any()
    assert ranked_pdf.filter(like="_importance").sum().tolist() == pytest.approx(
        [1, 1, 1]
    )
    expected_ranks = ranked_pdf[["rf_importance", "gb_importance"]].rank(
        ascending=False
    )
    assert (
        ranked_pdf[["rf_rank", "gb_rank"]].to_numpy() == expected_ranks.to_numpy()
    ).all()
    assert (ranked_pdf.avg_rank == expected_ranks.mean(axis=1)).all()


def test_selected_feature_lists_are_nested(spark, study):
    selection_df = importance.recursive_feature_selection(
        spark, study, elimination=RecursiveFeatureElimination(FOREST)
    )
    selection_pdf = selection_df.toPandas()
    expected_sizes = [*range(51, 11, -3), 10]
    assert (
        selection_pdf.n_features.tolist()
        == selection_pdf.features.map(len).tolist()
        == expected_sizes
    )
    assert all(
        set(superset) > set(subset)
        for superset, subset in pairwise(selection_pdf.features)
    )
    assert selection_pdf[selection_pdf.chosen].mean_auc.tolist() == [
        selection_pdf.mean_auc.max()
    ]
    assert selection_pdf.mean_auc.max() >= 0.8
