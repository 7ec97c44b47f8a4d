"""Tests for clustering against NumPy reference implementations, and for segment maintenance."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import RDD

from tests.support import assert_same_rows, to_sorted_tuples
from turnpoint.jobs.segments import archetypes, maintenance, review
from turnpoint.ml import kmeans
from turnpoint.ml.agreement import compare_clusterings
from turnpoint.ml.hierarchy import run_bisecting_kmeans
from turnpoint.ml.silhouette import estimated_silhouettes, exact_silhouettes
from turnpoint.plans import segments
from turnpoint.plans.production import PRODUCTION_FEATURES
from turnpoint.plans.study import Study

MEMBER_SCHEMA = "labelling INT, zip STRING, cluster_id INT, point ARRAY<DOUBLE>"


def euclidean_distance_matrix(points, other_points):
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points, labels):
    cluster_indices = np.unique(labels, return_inverse=True)[1]
    return np.square(points - cluster_means(points, labels)[cluster_indices]).sum()


def reference_kmeans_inertia(points, k, n_init):
    rng, inertias = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(30):
            labels = euclidean_distance_matrix(points, centroids).argmin(axis=1)
            centroids = cluster_means(points, labels)
        inertias.append(inertia(points, labels))
    return min(inertias)


def reference_silhouettes(points, labels):
    scores = []
    for i, distances in enumerate(euclidean_distance_matrix(points, points)):
        intra_dists = distances[(labels == labels[i]) & (np.arange(len(points)) != i)]
        inter_means = [
            distances[labels == label].mean() for label in set(labels) - {labels[i]}
        ]
        a, b = (
            (intra_dists.mean(), min(inter_means))
            if len(intra_dists) and inter_means
            else (0, 0)
        )
        scores.append((b - a) / max(a, b) if a or b else 0)
    return np.array(scores)


def assert_valid_clustering(points, labels, sort_dimension):
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    centroids = cluster_means(points, labels)
    assert (
        euclidean_distance_matrix(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert (np.diff(centroids[:, sort_dimension]) > 0).all()
    assert inertia(points, labels) <= 1.05 * reference_kmeans_inertia(points, 5, 50)


@pytest.fixture
def members(frame):
    def build(points, labels=None):
        labels = [0] * len(points) if labels is None else labels.tolist()
        return frame(
            MEMBER_SCHEMA,
            [(0, f"{i:05}", labels[i], p) for i, p in enumerate(points.tolist())],
        )

    return build


@pytest.fixture(scope="module")
def z_matrix(sql):
    return (
        sql["zip_matrix_scaling"]
        .to_pandas()
        .pivot(index="zip", columns="feature", values="z")
    )


def to_pandas_by_zip(df):
    return df.toPandas().set_index("zip").sort_index()


def test_kmeans_recovers_true_clusters_regardless_of_partitioning(members, monkeypatch):
    true_labels = np.repeat(np.arange(4), [300, 60, 30, 3])
    points = 10 * np.eye(4)[true_labels] + np.random.default_rng(3).normal(
        size=(len(true_labels), 4)
    )
    points_df = members(points).drop("cluster_id")
    single_task_runs = kmeans.run_kmeans(points_df, {2: 3, 4: 5})
    monkeypatch.setattr(kmeans, "_MIN_TASK_POINTS", 10)
    monkeypatch.setattr(kmeans, "_FAN_IN", 2)
    multi_task_runs = kmeans.run_kmeans(points_df, {2: 3, 4: 5})
    for k in multi_task_runs:
        assert [run.inertia for run in multi_task_runs[k]] == pytest.approx(
            [run.inertia for run in single_task_runs[k]]
        )
    assert kmeans.select_best_clustering(multi_task_runs[4]).inertia == pytest.approx(
        inertia(points, true_labels)
    )


def test_fewer_distinct_points_than_clusters(members):
    points_df = members(np.array([[5.0, 0.0]] * 6 + [[1.0, 0.0]] * 2)).drop(
        "cluster_id"
    )
    clustering = kmeans.select_best_clustering(
        kmeans.run_kmeans(points_df, {4: 2})[4]
    ).ordered_by(0)
    assert clustering.sizes.tolist() == [2, 6, 0, 0]
    for labelled_df in (
        clustering.assign(points_df),
        run_bisecting_kmeans(points_df, 4, 0),
    ):
        assert to_pandas_by_zip(labelled_df).cluster_id.tolist() == [1] * 6 + [0] * 2


def test_blockwise_silhouettes_match_reference(members):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(90, 6)) + 20
    points[:30] = points[0]
    labels = np.r_[np.zeros(30, int), rng.integers(0, 3, 59), 7]
    result_pdf = to_pandas_by_zip(
        exact_silhouettes(members(points, labels), block_points=16)
    )
    assert result_pdf.silhouette.tolist() == pytest.approx(
        reference_silhouettes(points, labels), abs=1e-10
    )
    assert result_pdf.own_distance.isna().tolist() == [False] * 89 + [True]
    one_cluster_pdf = to_pandas_by_zip(
        exact_silhouettes(members(points[:3]), block_points=1)
    )
    assert (
        one_cluster_pdf.other_distance.isna().all()
        and (one_cluster_pdf.silhouette == 0).all()
    )


def test_sharded_silhouettes_approximate_reference_per_cluster(members):
    labels = np.repeat(np.arange(4), [1500, 500, 40, 1])
    points = 2 * np.eye(8)[labels] + np.random.default_rng(5).standard_t(
        5, (len(labels), 8)
    )
    result_pdf = to_pandas_by_zip(
        estimated_silhouettes(members(points, labels), shard_points=256)
    )
    expected = pd.Series(reference_silhouettes(points, labels)).groupby(labels).mean()
    means = result_pdf.groupby("cluster_id").silhouette.mean()
    assert means.tolist() == pytest.approx(expected.tolist(), abs=0.02)


def test_agreement_is_invariant_to_label_permutation(frame):
    old_df = frame("zip INT, cluster_id INT", enumerate([0, 0, 0, 1, 1, -1]))
    new_df = frame("zip INT, cluster_id INT", enumerate([2, 2, 0, 0, 0, 1]))
    result = compare_clusterings(old_df, new_df, 4)
    assert (result.pairing, result.total, result.changed, result.share) == (
        (2, 0, 1, 3),
        5,
        1,
        0.8,
    )
    assert compare_clusterings(old_df.limit(0), new_df, 4).share is None


def test_archetype_clustering_is_valid_and_writes_outputs(
    spark, study, sql, z_matrix, out, store
):
    result_pdf = to_pandas_by_zip(archetypes.archetype_clustering(spark, study, out))
    points = z_matrix.to_numpy()
    labels = result_pdf.cluster_id.to_numpy()
    assert_valid_clustering(
        points, labels, z_matrix.columns.get_loc("home_value_index_mean")
    )
    assert result_pdf.distance.tolist() == pytest.approx(
        euclidean_distance_matrix(points, cluster_means(points, labels)).min(axis=1)
    )
    report = store.read_report("archetypes")
    assert report["sizes"] == result_pdf.cluster_name.value_counts().to_dict()
    assert report["mean_silhouette"] == pytest.approx(
        reference_silhouettes(points, labels).mean()
    )
    assert_same_rows(store.read("zip_feature_matrix"), sql["zip_feature_matrix"])
    assert (
        store.read(segments.CLUSTERED_SET).dropna().count()
        == sql["modeling_set"].num_rows
    )


def test_single_month_zip_is_excluded_from_fit_but_labelled(
    spark, study, z_matrix, out, store
):
    truncated_study = Study(spark, study.data_dir, study.stages)
    truncated_study.modeling_set = study.modeling_set.where(
        f"zip != '{z_matrix.index[0]}' OR month = '2021-01-31'"
    )
    assert (
        archetypes.archetype_clustering(spark, truncated_study, out).count()
        == len(z_matrix) - 1
    )
    assert store.read(segments.LABEL_TABLE).count() == len(z_matrix)


def test_report_and_sweep_silhouettes_match_reference_on_large_clusters(
    spark, frame, out, store
):
    labels = np.repeat(np.arange(5), [1300, 250, 150, 60, 40])
    points = 9 * np.eye(5)[labels] + np.random.default_rng(6).normal(
        size=(len(labels), 5)
    )
    rows = [(f"{i:05}", True, point) for i, point in enumerate(points.tolist())]
    large_study = Study(spark, "unused")
    large_study.archetype_points = frame(
        "zip STRING, complete BOOLEAN, point ARRAY<DOUBLE>", rows
    )
    large_study.modeling_set = large_study.archetype_points.select("zip")
    expected = reference_silhouettes(points, labels).mean()

    archetypes.archetype_clustering(spark, large_study, out, silhouette="exact")
    report = store.read_report("archetypes")
    assert (report["silhouette_method"], report["silhouette_error"]) == ("exact", 0)
    assert report["mean_silhouette"] == pytest.approx(expected, abs=1e-10)

    tree_labels = to_pandas_by_zip(
        archetypes.hierarchical_cluster_check(spark, large_study, out)
    ).tree_cluster_id
    report = store.read_report("hierarchical_cluster_check")
    assert report["silhouette_method"] == "estimated"
    assert 0 < report["kmeans_silhouette_error"] < 0.002
    assert report["kmeans_silhouette"] == pytest.approx(expected, abs=0.002)
    expected_hierarchical = reference_silhouettes(points, tree_labels.to_numpy()).mean()
    assert report["hierarchy_silhouette"] == pytest.approx(
        expected_hierarchical, abs=0.002
    )

    sweep = archetypes._KMeansSweep.run(large_study.archetype_points)
    for k, clustering in sweep.best.items():
        scores = reference_silhouettes(
            points, euclidean_distance_matrix(points, clustering.centres).argmin(axis=1)
        )
        assert sweep.silhouettes[k] == pytest.approx(scores.mean(), abs=0.005)


def test_sweep_inertia_is_comparable_to_reference(spark, study, z_matrix):
    sweep_pdf = archetypes.cluster_count_sweep(spark, study).toPandas().set_index("k")
    assert sweep_pdf.index.tolist() == list(range(2, 13))
    assert sweep_pdf.index[sweep_pdf.best].tolist() == [sweep_pdf.silhouette.idxmax()]
    for k, actual_inertia in sweep_pdf.inertia.items():
        assert actual_inertia <= 1.05 * reference_kmeans_inertia(
            z_matrix.to_numpy(), k, 20
        )


def test_hierarchical_inertia_is_comparable_to_kmeans(
    spark, study, z_matrix, out, store
):
    result_pdf = to_pandas_by_zip(
        archetypes.hierarchical_cluster_check(spark, study, out)
    )
    points = z_matrix.to_numpy()
    assert inertia(points, result_pdf.tree_cluster_id) <= 1.3 * inertia(
        points, result_pdf.cluster_id
    )
    mean_home_values = z_matrix.home_value_index_mean.groupby(
        result_pdf.tree_cluster_id
    ).mean()
    assert mean_home_values.is_monotonic_increasing
    cell_sizes = result_pdf.groupby(["cluster_id", "tree_cluster_id"]).transform("size")
    assert (cell_sizes == result_pdf.overlap).all()
    crosstab = (
        pd.crosstab(result_pdf.cluster_id, result_pdf.tree_cluster_id)
        .to_numpy()
        .tolist()
    )
    assert store.read_report("hierarchical_cluster_check")["cross_table"] == crosstab


def test_principal_components_match_leading_eigenvectors(
    spark, study, z_matrix, out, store
):
    eigvals, eigvecs = np.linalg.eigh(np.cov(z_matrix.to_numpy().T))
    axes = eigvecs[:, [-1, -2]]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])
    result_pdf = to_pandas_by_zip(
        archetypes.zip_principal_components(spark, study, out)
    )
    assert result_pdf[["pc1", "pc2"]].to_numpy() == pytest.approx(
        z_matrix.to_numpy() @ axes, abs=1e-8
    )
    assert result_pdf.pc2_explained.unique() == pytest.approx(
        [eigvals[-2] / eigvals.sum()]
    )
    ranked_features = z_matrix.columns[
        np.argsort(-np.linalg.norm(axes, axis=1))
    ].tolist()
    assert list(store.read_report("strongest_loadings")) == ranked_features[:6]
    loadings_df = archetypes.principal_component_loadings(spark, study)
    assert to_sorted_tuples(loadings_df, "position", "feature") == list(
        enumerate(ranked_features, 1)
    )


def test_estimated_segment_silhouettes_match_exact_means(spark, study, sql):
    exact = sql["segment_silhouette"].to_pandas().groupby("cluster_id").silhouette
    _, sizes, means = zip(
        *to_sorted_tuples(review.segment_silhouette_approx(spark, study))
    )
    assert list(sizes) == exact.size().tolist()
    assert means == pytest.approx(exact.mean().tolist(), abs=0.02)


def test_strategy_comparison_uses_first_strategy_as_baseline(spark, study, out, store):
    result_pdf = archetypes.clustering_strategy_comparison(spark, study, out).toPandas()
    by_strategy = result_pdf.groupby("strategy")
    assert by_strategy.k.agg(list).to_dict() == dict.fromkeys("ABC", list(range(2, 13)))
    assert (
        result_pdf.index[result_pdf.best_k].tolist()
        == by_strategy.silhouette.idxmax().tolist()
    )
    k5_pdf = result_pdf.dropna(subset="agreement").set_index("strategy")
    assert (k5_pdf.k == 5).all() and k5_pdf.agreement["A"] == 1
    assert (k5_pdf.common_zips <= k5_pdf.n_zips.min()).all()
    report = store.read_report("clustering_strategies")
    assert report["best_strategy"] == k5_pdf.silhouette.idxmax()
    assert (
        sum(c["n_zips"] for c in report["clusters"])
        == k5_pdf.n_zips[report["best_strategy"]]
    )
    n_changed = (1 - k5_pdf.agreement) * k5_pdf.common_zips
    assert report["changed_against_a"] == pytest.approx(n_changed.to_dict())


def test_each_strategy_is_clustered_and_projected_onto_own_components(
    spark, study, sql, out, store
):
    result_pdf = archetypes.clustering_strategy_maps(spark, study, out).toPandas()
    sizes = pd.crosstab(result_pdf.cluster_id, result_pdf.strategy).to_dict("list")
    assert store.read_report("strategy_cluster_sizes") == sizes and list(sizes) == list(
        "ABC"
    )
    pc1_means = result_pdf.groupby(["cluster_id", "strategy"]).pc1.mean().unstack()
    assert (pc1_means.diff()[1:] > 0).all(axis=None)

    strategy_c_pdf = result_pdf[result_pdf.strategy == "C"].set_index("zip")
    features_pdf = (
        sql["feature_build"].to_pandas().dropna(subset=list(PRODUCTION_FEATURES))
    )
    means = (
        features_pdf.groupby("zip")[list(PRODUCTION_FEATURES)]
        .mean()
        .loc[strategy_c_pdf.index]
    )
    points = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    eigvals, eigvecs = np.linalg.eigh(np.cov(points.T))
    axes = (
        eigvecs[:, ::-1]
        * np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), range(18)])[::-1]
    )
    assert strategy_c_pdf[["pc1", "pc2"]].to_numpy() == pytest.approx(
        points @ axes[:, :2], abs=1e-6
    )
    assert strategy_c_pdf.pc1_explained.unique() == pytest.approx(
        [eigvals[-1] / eigvals.sum()]
    )
    assert_valid_clustering(points @ axes, strategy_c_pdf.cluster_id.to_numpy(), 0)


def test_segment_restamp_preserves_rows_and_other_columns(
    spark, frame, study, out, store
):
    segment_row = study.segments.first()
    store.write(
        "notes", frame("note STRING, zip STRING", [("kept", segment_row.zip)] * 2)
    )
    first_run_df = maintenance.segment_restamp(
        spark, study, out, tables=["notes", "absent"]
    )
    assert_same_rows(
        maintenance.segment_restamp(spark, study, out, tables=["notes"]), first_run_df
    )
    assert to_sorted_tuples(store.read("notes")) == [("kept", *segment_row)] * 2
    original_df = spark.read.parquet(f"{study.data_dir}/issued_scores.parquet")
    assert store.read("issued_scores").dtypes == original_df.dtypes
    before_df, after_df = (
        df.drop("cluster_id", "cluster_name")
        for df in (original_df, store.read("issued_scores"))
    )
    assert before_df.exceptAll(after_df).isEmpty()


def test_large_cluster_sums_are_merged_before_collect(members, monkeypatch):
    points_df = members(np.random.default_rng(5).normal(size=(80, 30)))
    collected = []
    single_task_runs = kmeans.run_kmeans(points_df, {3: 100}, max_iterations=1)[3]
    collect = RDD.collect

    def spy_collect(rdd):
        collected.append(collect(rdd))
        return collected[-1]

    monkeypatch.setattr(kmeans, "task_count", lambda *_: 4)
    monkeypatch.setattr(RDD, "collect", spy_collect)
    multi_task_runs = kmeans.run_kmeans(points_df, {3: 100}, max_iterations=1)[3]
    assert len(collected[-1]) == 1
    assert [run.inertia for run in multi_task_runs] == pytest.approx(
        [run.inertia for run in single_task_runs]
    )


def test_reclustering_writes_modeling_set_once(spark, study, out, store):
    maintenance.recluster_zips(spark, study, out)
    assert store.superseded(segments.CLUSTERED_SET) == []


def test_clustered_set_dictionary_encodes_only_low_cardinality_columns(
    spark, study, out, store
):
    archetypes.archetype_clustering(spark, study, out)
    file_metadata = map(
        pq.read_metadata, store.read(segments.CLUSTERED_SET).inputFiles()
    )
    columns = (
        max(file_metadata, key=lambda meta: meta.num_rows)
        .row_group(0)
        .to_dict()["columns"]
    )
    dict_encoded = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert {"zip", "cluster_name"} <= dict_encoded and dict_encoded.isdisjoint(
        PRODUCTION_FEATURES
    )
