"""Evaluate and profile the current segmentation."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import DIRECTIONS
from turnpoint.functions.arithmetic import percent
from turnpoint.ml.agreement import compare_clusterings
from turnpoint.ml.silhouette import estimated_silhouettes, exact_silhouettes
from turnpoint.operators.bounded import create_local_dataframe
from turnpoint.operators.frames import derive, project, stack, summarize
from turnpoint.operators.profiling import box_statistics, with_totals
from turnpoint.operators.quantiles import QUARTILES
from turnpoint.plans.labels import DIRECTION_COUNTS
from turnpoint.plans.segments import ARCHETYPE_PROFILE, SEGMENTS, with_segments
from turnpoint.plans.study import Source, Study
from turnpoint.sources.cards import MONTHLY_MODEL
from turnpoint.sources.tables import ISSUED_SCORES

__all__ = [
    "segment_silhouette",
    "segment_silhouette_approx",
    "segment_profiles",
    "segment_label_mix",
    "segment_agreement",
]

# Avoids division by zero when all centroids have the same value for a feature.
_SPREAD_FLOOR = "1e-9D"


def segment_silhouette(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ZIP's exact silhouette score. Cost is quadratic in the number of ZIPs."""
    return exact_silhouettes(_load_labelled_points(spark, source)).drop("labelling")


def segment_silhouette_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each segment's mean silhouette score. Cost is linear in the number of ZIPs."""
    scores = estimated_silhouettes(_load_labelled_points(spark, source))
    return summarize(
        scores, ["cluster_id"], n_zips="count(*)", mean_silhouette="avg(silhouette)"
    )


def segment_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each segment's centroid and box plot statistics for every clustering feature."""
    values = stack(
        _load_labelled_points(spark, source), ["cluster_id"], ARCHETYPE_PROFILE.columns
    )
    feature_window = "OVER (PARTITION BY feature)"
    stddev = f"stddev_samp(mean) {feature_window} + {_SPREAD_FLOOR}"
    return project(
        box_statistics(values, ["cluster_id", "feature"]),
        "cluster_id",
        "feature",
        "n AS n_zips",
        "mean AS centroid",
        f"(mean - avg(mean) {feature_window}) / ({stddev}) AS centroid_z",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def segment_label_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate segments and transition labels, with a total and row percentages."""
    study = Study.of(spark, source)
    zip_counts = summarize(
        study.modeling_labels, ["zip"], **DIRECTION_COUNTS, n_total="count(*)"
    )
    counts = summarize(
        with_totals(with_segments(zip_counts, study.segments), ["cluster_name"]),
        ["cluster_name"],
        **{column: f"sum({column})" for column in (*DIRECTION_COUNTS, "n_total")},
    )
    return derive(
        counts,
        **{
            f"pct_{label}": percent(f"n_{label}", "n_total")
            for label in DIRECTIONS.values()
        },
    )


def segment_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Count the ZIPs reassigned since their earliest score, ignoring cluster renumbering."""
    study = Study.of(spark, source)
    scores = study.table(ISSUED_SCORES).filter(f"model_name = '{MONTHLY_MODEL}'")
    initial_labels = summarize(
        scores, ["zip"], cluster_id="min_by(cluster_id, score_month)"
    )
    agreement = compare_clusterings(initial_labels, study.segments, SEGMENTS)
    rows = [
        (
            old,
            new,
            agreement.table[old][new],
            agreement.pairing[old] == new,
            agreement.share,
            agreement.changed,
        )
        for old, new in product(range(SEGMENTS), repeat=2)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "old_cluster_id INT, new_cluster_id INT, n_zips BIGINT, matched BOOLEAN, "
        "agreement DOUBLE, changed_zips BIGINT",
    )


def _load_labelled_points(spark: SparkSession, source: Source) -> DataFrame:
    study = Study.of(spark, source)
    labels = project(study.segments, "zip", "cluster_id", labelling="0")
    return study.archetype_points.filter("complete").join(labels, "zip")
