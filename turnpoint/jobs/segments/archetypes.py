"""Cluster ZIPs into market archetypes and evaluate the cluster count and stability."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import CLUSTER_COLUMNS
from turnpoint.functions.literals import literal
from turnpoint.functions.periods import Period
from turnpoint.ml.agreement import compare_clusterings
from turnpoint.ml.components import Components, principal_components
from turnpoint.ml.hierarchy import run_bisecting_kmeans
from turnpoint.ml.kmeans import (
    Clustering,
    assign_clusters,
    run_kmeans,
    select_best_clustering,
)
from turnpoint.ml.silhouette import mean_silhouettes
from turnpoint.operators.bounded import create_local_dataframe
from turnpoint.operators.checks import require_empty
from turnpoint.operators.frames import derive, explode_variants, project, union_all
from turnpoint.plans import segments
from turnpoint.plans.features import MONTHLY_FEATURES
from turnpoint.plans.labels import label_candidates
from turnpoint.plans.segments import (
    ARCHETYPE_PROFILE,
    ARCHETYPES,
    SEGMENT_STARTS,
    SEGMENTS,
)
from turnpoint.plans.study import Source, Study
from turnpoint.session import map_concurrently, run_concurrently
from turnpoint.storage import Store, materialize

__all__ = [
    "zip_feature_matrix",
    "zip_matrix_scaling",
    "archetype_clustering",
    "cluster_count_sweep",
    "hierarchical_cluster_check",
    "zip_principal_components",
    "principal_component_loadings",
    "clustering_strategy_comparison",
    "clustering_strategy_maps",
]

EXTREME_Z = 5
SWEEP_CLUSTER_COUNTS = range(2, 13)
SWEEP_STARTS = 20
MAX_REPORTED_LOADINGS = 6
# The period used for the original archetypes, before labels were available for later years.
EARLY_MONTHS = Period.parse("2019-06:2021-12")


def zip_feature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each modelled ZIP's history as 16 means and 6 trend slopes."""
    return ARCHETYPE_PROFILE.matrix(Study.of(spark, source).modelled_rows)


def zip_matrix_scaling(spark: SparkSession, source: Source) -> DataFrame:
    """Standardise the ZIP feature matrix and flag outliers that could skew a centroid."""
    variants = (
        {"feature": literal(column), "raw_value": column, "z": f"point[{index}]"}
        for index, column in enumerate(ARCHETYPE_PROFILE.columns)
    )
    return derive(
        explode_variants(_load_complete_points(spark, source), ["zip"], variants),
        extreme=f"abs(z) > {EXTREME_Z}",
    )


def archetype_clustering(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    silhouette: str = "estimated",
) -> DataFrame:
    """Cluster ZIPs into five archetypes on long-run levels and trends, ordered by ascending price.

    Writes the ZIP feature matrix, the labels and the clustered modelling set, which fails
    validation if any row has no cluster. ZIPs with too little history for trends are excluded from
    fitting and assigned to the nearest centroid. ``silhouette`` selects the reported score:
    'estimated' (with an error estimate) or 'exact' (quadratic cost).
    """
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    modeling_set = study.modeling_set
    points = study.archetype_points
    clustering = ARCHETYPES.fit(points)
    labelled = materialize(ARCHETYPES.label(points, clustering))
    members = labelled.filter("complete")

    def validate_assignments(df: DataFrame) -> None:
        require_empty(
            df.filter("cluster_id IS NULL").select("zip"),
            "ZIPs are left without a cluster",
        )

    clustered = segments.replace_cluster_columns(modeling_set, labelled)
    silhouettes, *_ = run_concurrently(
        spark,
        lambda: mean_silhouettes(derive(members, labelling="0"), silhouette),
        lambda: store.write("zip_feature_matrix", points.drop("point", "complete")),
        lambda: store.write(
            segments.LABEL_TABLE, project(labelled, "zip", *CLUSTER_COLUMNS)
        ),
        lambda: store.write(
            segments.CLUSTERED_SET,
            clustered,
            check=validate_assignments,
            plain=MONTHLY_FEATURES,
        ),
    )
    report = {
        "sizes": dict(zip(ARCHETYPES.names, clustering.sizes.tolist())),
        "mean_silhouette": silhouettes[0].value,
        "silhouette_method": silhouette,
        "silhouette_error": silhouettes[0].error,
    }
    store.report("archetypes", report)
    return project(members, "zip", *CLUSTER_COLUMNS, "distance")


def cluster_count_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute inertia and silhouette for k = 2 to 12 to help choose the number of archetypes."""
    sweep = _KMeansSweep.run(_load_complete_points(spark, source))
    rows = [
        (k, sweep.n_zips, sweep.best[k].inertia, silhouette, k == sweep.best_count)
        for k, silhouette in sorted(sweep.silhouettes.items())
    ]
    return create_local_dataframe(
        spark,
        rows,
        "k INT, n_zips BIGINT, inertia DOUBLE, silhouette DOUBLE, best BOOLEAN",
    )


def hierarchical_cluster_check(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    silhouette: str = "estimated",
) -> DataFrame:
    """Cross-check the archetypes against a bisecting k-means clustering of the same ZIPs.

    ``silhouette`` is 'estimated' (reported with an error estimate) or 'exact' (quadratic cost).
    """
    points = project(_load_complete_points(spark, source), "zip", "point", "complete")
    kmeans_labels, tree_labels = run_concurrently(
        spark,
        lambda: materialize(ARCHETYPES.fit(points).assign(points).drop("distance")),
        lambda: materialize(
            run_bisecting_kmeans(points, SEGMENTS, ARCHETYPES.order_dimension)
        ),
    )
    cross_table = compare_clusterings(kmeans_labels, tree_labels, SEGMENTS).table
    combined = derive(kmeans_labels, labelling="0").unionByName(
        derive(tree_labels, labelling="1")
    )
    silhouettes = mean_silhouettes(combined, silhouette)
    Store(spark, output_dir).report(
        "hierarchical_cluster_check",
        {
            "cross_table": cross_table,
            "silhouette_method": silhouette,
            "kmeans_silhouette": silhouettes[0].value,
            "kmeans_silhouette_error": silhouettes[0].error,
            "hierarchy_silhouette": silhouettes[1].value,
            "hierarchy_silhouette_error": silhouettes[1].error,
        },
    )
    return project(
        kmeans_labels.join(
            project(tree_labels, "zip", tree_cluster_id="cluster_id"), "zip"
        ),
        "zip",
        "cluster_id",
        "tree_cluster_id",
        overlap=f"bigint({literal(cross_table)}[cluster_id][tree_cluster_id])",
    )


def zip_principal_components(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Project ZIPs onto the first two principal components for plotting the archetypes."""
    points = _load_complete_points(spark, source)
    components = principal_components(points)
    top_loadings = _rank_loadings(components)[:MAX_REPORTED_LOADINGS]
    Store(spark, output_dir).report(
        "strongest_loadings",
        {feature: {"pc1": pc1, "pc2": pc2} for feature, pc1, pc2, _ in top_loadings},
    )
    return project(points, "zip", **_pca_columns(components))


def principal_component_loadings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feature's loadings on the first two components, by descending magnitude."""
    loadings = _rank_loadings(
        principal_components(_load_complete_points(spark, source))
    )
    return create_local_dataframe(
        spark,
        [(*loading, position) for position, loading in enumerate(loadings, 1)],
        "feature STRING, pc1 DOUBLE, pc2 DOUBLE, length DOUBLE, position INT",
    )


def clustering_strategy_comparison(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compare three feature sets by silhouette score and the number of reassigned ZIPs.

    A is the archetype profile over the early labelled months. B excludes its annual features and
    C uses the means of the production features, both over all study months.
    """
    strategies = _build_strategies(Study.of(spark, source))

    def run_sweep(name: str) -> _KMeansSweep:
        profile, features = strategies[name]
        return _KMeansSweep.run(
            profile.points(features).filter("complete"), {SEGMENTS: SEGMENT_STARTS}
        )

    sweeps = dict(zip(strategies, map_concurrently(spark, run_sweep, strategies)))
    assignments = {
        name: select_best_clustering(s.runs[SEGMENTS]).assign(s.points)
        for name, s in sweeps.items()
    }
    baseline = materialize(
        reduce(lambda a, b: a.join(b, "zip", "left_semi"), assignments.values())
    )
    comparisons = map_concurrently(
        spark,
        lambda labels: compare_clusterings(baseline, labels, SEGMENTS),
        assignments.values(),
    )
    agreements = dict(zip(assignments, comparisons))

    best_strategy = max(
        sweeps, key=lambda name: sweeps[name].silhouettes.get(SEGMENTS, -1)
    )
    Store(spark, output_dir).report(
        "clustering_strategies",
        {
            "best_strategy": best_strategy,
            "clusters": strategies[best_strategy][0].cluster_means(
                assignments[best_strategy]
            ),
            "changed_against_a": {
                name: agreement.changed for name, agreement in agreements.items()
            },
        },
    )
    rows = [
        (
            name,
            k,
            sweep.n_zips,
            agreements[name].total,
            silhouette,
            k == sweep.best_count,
            agreements[name].share if k == SEGMENTS else None,
        )
        for name, sweep in sweeps.items()
        for k, silhouette in sorted(sweep.silhouettes.items())
    ]
    return create_local_dataframe(
        spark,
        rows,
        "strategy STRING, k INT, n_zips BIGINT, common_zips BIGINT, silhouette DOUBLE, "
        "best_k BOOLEAN, agreement DOUBLE",
    )


def clustering_strategy_maps(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Cluster ZIPs under each strategy and project them onto its first two principal components.

    Clusters are fitted on all of a strategy's features and numbered along its first component.
    """
    strategies = _build_strategies(Study.of(spark, source))

    def cluster_and_project(name: str) -> tuple[DataFrame, list[int]]:
        profile, features = strategies[name]
        points = profile.points(features).filter("complete")
        runs, components = run_concurrently(
            spark,
            lambda: run_kmeans(points, {SEGMENTS: SEGMENT_STARTS})[SEGMENTS],
            lambda: principal_components(points),
        )
        clustering = select_best_clustering(runs).ordered_along(components.axes[0])
        projected = project(
            clustering.assign(points),
            f"{literal(name)} AS strategy",
            "zip",
            "cluster_id",
            **_pca_columns(components),
        )
        return projected, clustering.sizes.tolist()

    projections, sizes = zip(*map_concurrently(spark, cluster_and_project, strategies))
    Store(spark, output_dir).report(
        "strategy_cluster_sizes", dict(zip(strategies, sizes))
    )
    return union_all(projections)


@dataclass(frozen=True)
class _KMeansSweep:
    """K-means fits and estimated silhouettes for each candidate k below the number of points."""

    points: DataFrame
    n_zips: int
    runs: Mapping[int, list[Clustering]]
    best: Mapping[int, Clustering]
    silhouettes: Mapping[int, float]

    @classmethod
    def run(
        cls, points: DataFrame, start_overrides: Mapping[int, int] | None = None
    ) -> _KMeansSweep:
        """Run the sweep. Extra starts from ``start_overrides`` share its passes but are unscored."""
        n_zips = points.count()
        starts = {k: SWEEP_STARTS for k in SWEEP_CLUSTER_COUNTS if k < n_zips}
        runs = run_kmeans(points, {**starts, **(start_overrides or {})})
        best = {k: select_best_clustering(runs[k][:SWEEP_STARTS]) for k in starts}
        if not best:
            return cls(points, n_zips, runs, best, {})
        assignments = materialize(
            assign_clusters(project(points, "zip", "point"), best)
        )
        means = mean_silhouettes(assignments, "estimated", replicates=1)
        return cls(
            points, n_zips, runs, best, {k: mean.value for k, mean in means.items()}
        )

    @property
    def best_count(self) -> int:
        """The k with the highest silhouette score, preferring the smaller k on ties."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get)


def _build_strategies(study: Study) -> dict[str, tuple[segments.Profile, DataFrame]]:
    """Map each strategy name to its ZIP profile and the feature rows it aggregates."""
    features = materialize(study.features.join(study.segments, "zip", "left_semi"))
    early_features = label_candidates(features).filter(
        f"complete AND {EARLY_MONTHS.holds()}"
    )
    recent_features = features.filter(segments.PROFILE_MONTHS.holds())
    return {
        "A": (ARCHETYPE_PROFILE, early_features),
        "B": (segments.MARKET_PROFILE, recent_features),
        "C": (segments.PRODUCTION_PROFILE, recent_features),
    }


def _pca_columns(components: Components) -> dict[str, str]:
    projections = {f"pc{axis + 1}": components.projection(axis) for axis in range(2)}
    return projections | {
        f"pc{n + 1}_explained": literal(components.explained[n]) for n in range(2)
    }


def _load_complete_points(spark: SparkSession, source: Source) -> DataFrame:
    return Study.of(spark, source).archetype_points.filter("complete")


def _rank_loadings(components: Components) -> list[tuple[str, float, float, float]]:
    norms = np.linalg.norm(components.axes, axis=0).tolist()
    loadings = zip(ARCHETYPE_PROFILE.columns, *components.axes.tolist(), norms)
    return sorted(loadings, key=lambda loading: -loading[-1])
