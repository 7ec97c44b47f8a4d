"""Tests for the ML components against brute-force references, using data with a known signal."""

import math
import time
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from tests.support import (
    assert_same_rows,
    get_oversized_codegen_method_sizes,
    months,
    pairwise_auc,
    to_sorted_tuples,
)
from turnpoint.errors import DataError
from turnpoint.functions.periods import Period
from turnpoint.ml import families
from turnpoint.ml.classifiers import Classifier, EnsembleClassifier, LinearClassifier
from turnpoint.ml.families import Boosting, Forest, Logistic, TrainingSet
from turnpoint.ml.folds import Fold, assign_folds
from turnpoint.ml.selection import (
    RecursiveFeatureElimination,
    FeatureSet,
    select_best_feature_set,
)
from turnpoint.ml.shapley import extract_leaves, build_leaf_tables, with_shapley_values
from turnpoint.ml.trials import DIRECTION, PROBABILITIES, TRANSITION, Trial, run_trials
from turnpoint.operators import scaling
from turnpoint.operators.frames import derive
from turnpoint.session import map_concurrently
from turnpoint.storage import materialize

FEATURES = ("strong", "weak", "noise", "flat")
MANY_FEATURES = tuple(f"x{index}" for index in range(71))
CLIPPED_SCALE = scaling.Scale(1.0, 2.0, -5.0, 5.0)
FEW_TREES = Boosting(trees=6, min_leaf_rows=5)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(11)
    keys = [(f"{n:05}", month) for n in range(25) for month in months("2020-01", 24)]
    pdf = pd.DataFrame(keys, columns=["zip", "month"])
    pdf[["strong", "weak", "noise"]], pdf["flat"] = rng.normal(size=(len(pdf), 3)), 1.0
    latent_score = 2 * pdf.strong + pdf.weak + rng.normal(size=len(pdf))
    pdf[TRANSITION] = (latent_score > 1.5).astype("int32")
    pdf[DIRECTION] = (pdf[TRANSITION] - (latent_score < -1.5)).astype("int32")
    return pdf


@pytest.fixture(scope="module")
def rows(spark, table):
    return materialize(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def boosted(rows):
    return FEW_TREES.fit(rows, FEATURES, TRANSITION)


def to_sorted_pandas(df):
    return df.toPandas().sort_values(["zip", "month"], ignore_index=True)


def test_fold_rejects_overlapping_train_and_test_periods():
    with pytest.raises(ValueError, match="must end before"):
        Fold(2021, Period.parse("2020-01:2021-01"), Period.of_year(2021))


def test_fold_periods_are_configurable(rows):
    fold = Fold(2021, Period.parse("2020-03:2020-04"), Period.parse("2021-06:2021-06"))
    counts_df = assign_folds(rows, [fold]).groupBy("role").count()
    assert to_sorted_tuples(counts_df) == [("test", 25), ("train", 50)]


def test_boosting_is_independent_of_partitioning_and_row_order(rows, boosted):
    refitted = FEW_TREES.fit(
        rows.repartition(3).sortWithinPartitions("noise"), FEATURES, TRANSITION
    )
    assert_same_rows(refitted.predict(rows, p=1), boosted.predict(rows, p=1))


def test_trials_exclude_holdout_from_training_and_compute_exact_auc(rows):
    trials = [
        Trial(family, FEATURES, Fold.before(2021))
        for family in (Logistic(), Forest(trees=8))
    ]
    flipped_df = derive(
        rows, **{TRANSITION: f"IF(year(month) = 2021, 1 - {TRANSITION}, {TRANSITION})"}
    )
    for result, flipped_result in zip(
        run_trials(rows, trials), run_trials(flipped_df, trials)
    ):
        scored_pdf = result.predictions.toPandas()
        assert (result.model.n_train, result.n_test) == (300, 300)
        assert result.auc == pytest.approx(
            pairwise_auc(scored_pdf[TRANSITION], scored_pdf.prob_transition)
        )
        assert result.auc > 0.85 and flipped_result.auc == pytest.approx(1 - result.auc)
        importances = result.model.importances()
        assert (
            max(importances, key=importances.get) == "strong"
            and importances["flat"] == 0
        )


@pytest.mark.parametrize("label", [TRANSITION, DIRECTION])
def test_logistic_fit_converges_with_constant_and_collinear_features(rows, label):
    rows = derive(rows, both="strong + weak")
    features = [*FEATURES, "both"]
    model = Logistic(balanced=False).fit(rows, features, label)
    scored_pdf = model.predict(rows, p=1).toPandas()
    scaled_pdf = (
        (scored_pdf[features] - scored_pdf[features].mean())
        / scored_pdf[features].std(ddof=0)
    ).fillna(0)
    loss_gradient = scaled_pdf.T @ (scored_pdf.p - (scored_pdf[label] == 1))
    assert (-loss_gradient).tolist() == pytest.approx(model.coefficients[-1], abs=0.01)


@pytest.mark.parametrize("tree_rows", [150, 500_000])
def test_forest_learns_signal_with_and_without_subsampling(rows, tree_rows):
    forest = Forest(trees=30, min_leaf_rows=5, tree_rows=tree_rows)
    (result,) = run_trials(rows, [Trial(forest, FEATURES, Fold.before(2021))])
    (model,), importances = result.model.models, result.model.importances()
    assert (model.getNumTrees, model.getSubsamplingRate()) == (
        30,
        min(1, tree_rows / 300),
    )
    assert result.auc > 0.9 and sorted(
        importances, key=importances.get, reverse=True
    ) == list(FEATURES)


def test_training_sample_preserves_class_balance(rows, table):
    train = TrainingSet(
        rows, FEATURES, TRANSITION, table[TRANSITION].value_counts().to_dict()
    )
    sample = train.sampled(200, seed=1)
    assert (
        160 < sample.rows.count() < 240
        and train.sampled(601, seed=1).rows.count() == 600
    )
    assert sample.class_weights(True) == pytest.approx(
        train.class_weights(True), rel=0.02
    )


def test_forest_is_independent_of_partitioning(rows):
    models = (
        Forest(trees=7).fit(df, FEATURES, DIRECTION)
        for df in (rows, rows.repartition(5))
    )
    assert_same_rows(
        *(model.predict(rows, **PROBABILITIES[DIRECTION]) for model in models)
    )


def test_classes_missing_from_training_get_zero_probability(rows):
    def fit_and_predict(train_df):
        model = FEW_TREES.fit(train_df, FEATURES, DIRECTION)
        return model.predict(rows, **PROBABILITIES[DIRECTION]).toPandas()

    no_stable_pdf = fit_and_predict(rows.where(f"{DIRECTION} != 0"))
    assert (no_stable_pdf.prob_stable == 0).all()
    assert pairwise_auc(no_stable_pdf[TRANSITION], no_stable_pdf.prob_up) > 0.7
    assert (fit_and_predict(rows.where(f"{DIRECTION} = 0")).prob_stable == 1).all()
    with pytest.raises(DataError, match="no rows to learn"):
        fit_and_predict(rows.limit(0))


def test_save_and_load_preserves_predictions(spark, rows, boosted, tmp_path):
    logistic = Logistic(winsorized=True).fit(rows, FEATURES, DIRECTION)
    forest = Forest(trees=4).fit(rows, FEATURES, DIRECTION)
    for name, model in (("boosted", boosted), ("line", logistic), ("forest", forest)):
        model.save(spark, str(tmp_path / name))
        loaded = Classifier.load(spark, str(tmp_path / name))
        assert_same_rows(loaded.predict(rows, p=1), model.predict(rows, p=1))


def test_shapley_values_equal_the_sum_over_all_coalitions(
    spark, rows, boosted, tmp_path
):
    (ensemble,) = boosted.models
    ensemble.save(str(tmp_path / "model"))
    node_rows = spark.read.parquet(str(tmp_path / "model" / "data")).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def compute_expected_value(tree_id, node_id, known_values):
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return node.prediction
        feature = FEATURES[node.split.featureIndex]
        children = (node.leftChild, node.rightChild)
        if feature in known_values:
            goes_right = known_values[feature] > node.split.leftCategoriesOrThreshold[0]
            return compute_expected_value(tree_id, children[goes_right], known_values)
        counts = [nodes[tree_id, child].impurityStats[0] for child in children]
        return np.average(
            [
                compute_expected_value(tree_id, child, known_values)
                for child in children
            ],
            weights=counts,
        )

    def compute_log_odds(row, coalition):
        known_values = {feature: row[feature] for feature in coalition}
        return sum(
            2 * w * compute_expected_value(tree_id, 0, known_values)
            for tree_id, w in enumerate(weights)
        )

    weights = ensemble.treeWeights
    shap_rows = with_shapley_values(boosted.predict(rows, p=1), boosted).collect()
    for row in shap_rows:
        total = row.shap_base + sum(row[f"shap_{feature}"] for feature in FEATURES)
        assert total == pytest.approx(math.log(row.p / (1 - row.p)), abs=1e-9)
        assert row.shap_flat == 0
    for row in shap_rows[::60]:
        for feature in FEATURES:
            other_features = [other for other in FEATURES if other != feature]
            contributions = (
                (
                    compute_log_odds(row, (*coalition, feature))
                    - compute_log_odds(row, coalition)
                )
                / (4 * math.comb(3, size))
                for size in range(4)
                for coalition in combinations(other_features, size)
            )
            assert row[f"shap_{feature}"] == pytest.approx(
                sum(contributions), abs=1e-10
            )


def test_feature_elimination_drops_uninformative_features_first(rows):
    elimination = RecursiveFeatureElimination(
        Forest(trees=10, min_leaf_rows=10), step=2, fewest=1
    )
    feature_sets = elimination.rank_sizes(rows, FEATURES, [Fold.before(2021)])
    assert [feature_set.features for feature_set in feature_sets] == [
        FEATURES,
        ("strong", "weak"),
        ("strong",),
    ]
    assert feature_sets[1].mean_auc > feature_sets[2].mean_auc > 0.8


def test_feature_selection_prefers_smaller_set_on_auc_tie():
    feature_sets = [
        FeatureSet(("a", "b", "c"), 0.8),
        FeatureSet(("a", "b"), 0.8),
        FeatureSet(("a",), None),
    ]
    assert select_best_feature_set(feature_sets) is feature_sets[1]


@pytest.mark.parametrize("task_rows", [200, 15_000])
def test_boosting_matches_mllib_regardless_of_task_count(
    rows, table, monkeypatch, task_rows
):
    monkeypatch.setattr(families, "MIN_TASK_ROWS", task_rows)
    monkeypatch.setattr(families, "_BOOSTING_TASK_CELLS", 5 * task_rows)
    features = FEATURES[:3]
    train = TrainingSet(
        rows, features, TRANSITION, table[TRANSITION].value_counts().to_dict()
    )
    estimator = GBTClassifier(
        maxIter=10,
        stepSize=0.05,
        maxDepth=4,
        subsamplingRate=0.8,
        minInstancesPerNode=20,
        seed=42,
    )
    expected = EnsembleClassifier(
        features, (0, 1), 600, (estimator.fit(train.examples()),)
    )
    actual = Boosting(trees=10).fit(rows, features, TRANSITION)
    assert_same_rows(actual.predict(rows, p=1), expected.predict(rows, p=1))
    assert actual.importances() == pytest.approx(expected.importances())


def test_multiclass_boosting_shares_passes_across_classes(spark, rows):
    def count_fit_jobs(label):
        spark.sparkContext.setJobGroup(f"boosting {label}", "")
        FEW_TREES.fit(rows, FEATURES, label)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting {label}")
        )

    n_binary_jobs, n_multiclass_jobs = map_concurrently(
        spark, count_fit_jobs, [TRANSITION, DIRECTION]
    )
    assert n_multiclass_jobs < 2 * n_binary_jobs


def test_forest_splits_large_sample_across_subforests(
    spark, rows, monkeypatch, tmp_path
):
    fit_calls = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, train_df):
        fit_calls.append(
            (estimator.getNumTrees(), train_df.count(), estimator.getSubsamplingRate())
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    forest = Forest(trees=31, tree_rows=30)
    model = forest.fit(rows, FEATURES, TRANSITION)
    tree_counts, row_counts, subsampling_rates = zip(*fit_calls)
    assert (
        sorted(tree_counts) == [10, 10, 11]
        and sum(row_counts) == 600
        and set(subsampling_rates) == {30 / 200}
    )
    assert model.models[0].getNumTrees == 31
    scored_df = model.predict(rows, p=1)
    assert pairwise_auc(*zip(*to_sorted_tuples(scored_df, TRANSITION, "p"))) > 0.9
    forest.fit(rows.repartition(5), FEATURES, TRANSITION).save(
        spark, str(tmp_path / "forest")
    )
    assert_same_rows(
        Classifier.load(spark, str(tmp_path / "forest")).predict(rows, p=1), scored_df
    )


def test_logistic_trials_fit_scales_once_per_fold(rows, monkeypatch):
    family = Logistic(winsorized=True)
    fold = Fold.before(2021)
    fit_scales_calls = []
    standalone_model = family.fit(fold.train_rows(rows), FEATURES[:2], TRANSITION)
    original_fit_scales = families.fit_scales

    def spy_fit_scales(train, features, **kwargs):
        fit_scales_calls.append(features)
        return original_fit_scales(train, features, **kwargs)

    monkeypatch.setattr(families, "fit_scales", spy_fit_scales)
    subset_result, _ = run_trials(
        rows, [Trial(family, FEATURES[:2], fold), Trial(family, FEATURES, fold)]
    )
    assert fit_scales_calls == [FEATURES]
    assert_same_rows(
        subset_result.model.predict(rows, p=1), standalone_model.predict(rows, p=1)
    )


def test_boosting_aggregates_only_the_smaller_sibling_node(rows, monkeypatch):
    row_counts = []
    original_repartition = RDD.repartition

    def spy_repartition(rdd, n_partitions):
        row_counts.append(
            sum(histogram[:, 0].imag.sum() for _, (histogram,) in rdd.collect())
        )
        return original_repartition(rdd, n_partitions)

    monkeypatch.setattr(families, "_BOOSTING_TASK_CELLS", 1_000)
    monkeypatch.setattr(RDD, "repartition", spy_repartition)
    Boosting(trees=1, subsample=1.0).fit(rows, FEATURES, TRANSITION)
    root_count, *lower_level_counts = row_counts
    assert (
        root_count == 600
        and len(lower_level_counts) == 3
        and max(lower_level_counts) <= 300
    )


@pytest.fixture
def grown_together(monkeypatch):
    """Record the number of models trained by each call to `grow_trees`."""
    model_counts = []
    original_grow_trees = families.grow_trees

    def spy_grow_trees(partitioned_data, split_thresholds, targets, *args, **kwargs):
        model_counts.append(len(targets))
        return original_grow_trees(
            partitioned_data, split_thresholds, targets, *args, **kwargs
        )

    monkeypatch.setattr(families, "grow_trees", spy_grow_trees)
    return model_counts


def test_feature_sets_share_boosting_passes_and_match_standalone_fits(
    rows, grown_together, monkeypatch
):
    wide_df = derive(
        rows, twin="strong", a="weak * noise", b="strong + noise", c="strong + weak"
    )
    feature_sets = [(*FEATURES, "a", "b"), ("c", "twin", "weak", "strong")]
    family = Boosting(trees=3)
    fold = Fold.before(2021)
    with monkeypatch.context() as patch:
        patch.setattr(families, "_BOOSTING_TASK_CELLS", 1_000)
        results = run_trials(
            wide_df, [Trial(family, features, fold) for features in feature_sets]
        )
    assert grown_together == [2]
    for features, result in zip(feature_sets, results):
        standalone_model = family.fit(fold.train_rows(wide_df), features, TRANSITION)
        assert_same_rows(
            result.model.predict(wide_df, p=1), standalone_model.predict(wide_df, p=1)
        )
        assert result.model.importances() == pytest.approx(
            standalone_model.importances()
        )


def test_boosting_reuses_model_for_class_shared_by_two_labels(rows, grown_together):
    labels = (TRANSITION, DIRECTION)
    trials = [
        Trial(Boosting(trees=2), FEATURES, Fold.before(2021), label) for label in labels
    ]
    transition_result, direction_result = run_trials(rows, trials)
    assert (
        grown_together == [3]
        and transition_result.model.models == direction_result.model.models[-1:]
    )


@pytest.fixture(scope="module")
def wide_rows(rows):
    feature_exprs = {
        name: f"strong + {index} * weak" for index, name in enumerate(MANY_FEATURES)
    }
    return materialize(derive(rows, **feature_exprs))


def test_wide_winsorized_scale_fit_stays_within_codegen_method_size_limit(
    wide_rows, monkeypatch
):
    summaries = []
    original_summary_rows = scaling.summary_rows
    monkeypatch.setattr(
        scaling,
        "summary_rows",
        lambda df: summaries.append(df) or original_summary_rows(df),
    )
    scale = scaling.fit_scales(wide_rows, MANY_FEATURES, tail=0.1)["x70"]
    values = wide_rows.select("x70").toPandas().x70
    clipped = values.clip(*values.quantile([0.1, 0.9]))
    assert (scale.center, scale.spread) == pytest.approx(
        (clipped.mean(), clipped.std(ddof=0))
    )
    assert get_oversized_codegen_method_sizes(summaries[-1]) == []


def test_wide_feature_scaling_stays_within_codegen_method_size_limit(wide_rows):
    scaled_df = scaling.apply_scales(
        wide_rows, dict.fromkeys(MANY_FEATURES, CLIPPED_SCALE)
    )
    train = TrainingSet(scaled_df, MANY_FEATURES, TRANSITION, {0: 1, 1: 1})
    assert get_oversized_codegen_method_sizes(train.dealt(2)) == []


def test_wide_multiclass_linear_scoring_stays_within_codegen_method_size_limit(
    wide_rows,
):
    scales = dict.fromkeys(MANY_FEATURES, scaling.Scale(1.0, 2.0))
    weights = [[weight] * len(MANY_FEATURES) for weight in (-0.01, 0.02, 0.03)]
    model = LinearClassifier(
        MANY_FEATURES, (-1, 0, 1), 600, scales, weights, [0.1, 0.2, 0.3]
    )
    assert (
        get_oversized_codegen_method_sizes(
            model.predict(wide_rows, **PROBABILITIES[DIRECTION])
        )
        == []
    )


def test_feature_elimination_reuses_materialized_data_across_set_sizes(
    rows, monkeypatch
):
    forest = Forest(trees=24, depth=3, tree_rows=25)
    fold = Fold.before(2021)
    materialize_calls = []
    (standalone_result,) = run_trials(rows, [Trial(forest, ("strong",), fold)])
    monkeypatch.setattr(
        families,
        "materialize",
        lambda *args: materialize_calls.append(args) or materialize(*args),
    )
    feature_sets = RecursiveFeatureElimination(forest, step=2, fewest=1).rank_sizes(
        rows, FEATURES, [fold]
    )
    assert len(materialize_calls) == 2
    assert feature_sets[-1].features == ("strong",) and feature_sets[
        -1
    ].mean_auc == pytest.approx(standalone_result.auc)


@pytest.mark.parametrize("depth", [1, 4, 6])
def test_grouped_leaf_shapley_values_match_per_leaf_sum(spark, rows, table, depth):
    model = Boosting(trees=3, depth=depth, min_leaf_rows=2).fit(
        rows, FEATURES, TRANSITION
    )
    leaves = list(extract_leaves(spark, model))
    matrix = table[list(FEATURES)].to_numpy()
    leaf_tables = build_leaf_tables(leaves)
    assert len(leaf_tables.groups) < len(leaves) / 3
    per_leaf_sum = sum(build_leaf_tables([leaf]).explain(matrix) for leaf in leaves)
    assert leaf_tables.explain(matrix) == pytest.approx(per_leaf_sum, abs=1e-12)
