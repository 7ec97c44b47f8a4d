"""Update the segmentation and propagate it to the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import CLUSTER_COLUMNS
from turnpoint.operators.frames import project
from turnpoint.plans import segments
from turnpoint.plans.segments import GROWTH_SEGMENTS
from turnpoint.plans.study import Source, Study
from turnpoint.session import map_concurrently, run_concurrently
from turnpoint.sources.scores import PUBLISHED_SCORES
from turnpoint.sources.tables import ISSUED_SCORES
from turnpoint.storage import Store, materialize

__all__ = ["recluster_zips", "segment_restamp"]

# Prediction and validation tables that are reported as skipped if missing.
EXPECTED_TABLES = (
    "monthly_transition_predictions",
    "monthly_direction_predictions",
    "forward_transition_predictions",
    "forward_direction_predictions",
    "latest_transition_predictions",
    "latest_direction_predictions",
    "history_transition_predictions",
    "history_direction_predictions",
    "history_features",
    PUBLISHED_SCORES,
    "forecast_validation",
)
# Tables whose cluster columns are clustering results rather than copies of the segment labels.
_CLUSTERING_OUTPUT_TABLES = (
    segments.LABEL_TABLE,
    "archetype_clustering_result",
    "hierarchical_cluster_check_result",
    "clustering_strategy_maps_result",
)


def recluster_zips(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = EXPECTED_TABLES,
) -> DataFrame:
    """Recluster the modelled ZIPs on the production features and propagate the new labels.

    Clusters are ordered by ascending growth. Overwrites the stored labels and the cluster columns
    of the modelling set, the issued scores and every output table with ZIP and cluster columns,
    except clustering results. Missing ``tables`` are reported. The old labels only determine which
    ZIPs are included.
    """
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    features = study.keep_features().filter(segments.PROFILE_MONTHS.holds())

    def fit_and_label() -> DataFrame:
        points = GROWTH_SEGMENTS.profile.points(
            features.join(study.segments, "zip", "left_semi")
        )
        return materialize(GROWTH_SEGMENTS.label(points, GROWTH_SEGMENTS.fit(points)))

    labelled, _ = run_concurrently(
        spark, fit_and_label, lambda: _copy_scores(study, store)
    )
    labels = store.write(
        segments.LABEL_TABLE, project(labelled, "zip", *CLUSTER_COLUMNS)
    )
    labelled_tables = [
        name
        for name, columns in store.tables().items()
        if "zip" in columns
        and set(CLUSTER_COLUMNS) & set(columns)
        and name not in _CLUSTERING_OUTPUT_TABLES
    ]
    name = segments.CLUSTERED_SET
    new_tables = {} if store.has(name) else {name: study.modeling_set}
    update_cluster_columns(
        store, [name, *labelled_tables, *tables], labels, **new_tables
    )
    store.report(
        "growth_segments", {"clusters": GROWTH_SEGMENTS.profile.cluster_means(labelled)}
    )
    comparison = labelled.join(
        project(study.segments, "zip", old_cluster_id="cluster_id"), "zip"
    )
    return project(comparison, "zip", "n_months", "old_cluster_id", *CLUSTER_COLUMNS)


def segment_restamp(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Apply the current segment labels to a stored copy of the issued scores and to ``tables``."""
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    _copy_scores(study, store)
    update_cluster_columns(store, [ISSUED_SCORES.name, *tables], study.segments)
    output_columns = (
        "zip",
        "score_month",
        "model_name",
        *CLUSTER_COLUMNS,
        "prob_transition",
    )
    return project(store.read(ISSUED_SCORES.name), *output_columns)


def update_cluster_columns(
    store: Store, names: Sequence[str], labels: DataFrame, /, **new_tables: DataFrame
) -> None:
    """Replace each table's cluster columns, preserving all rows, and report missing tables.

    ``new_tables`` supplies the DataFrames of tables being written for the first time.
    """

    def update_table(name: str) -> None:
        df = new_tables[name] if name in new_tables else store.read(name)
        store.write(name, segments.replace_cluster_columns(df, labels))

    available = [
        name for name in dict.fromkeys(names) if name in new_tables or store.has(name)
    ]
    map_concurrently(store.spark, update_table, available)
    store.report(
        "restamped_tables",
        {"updated": available, "skipped": [n for n in names if n not in available]},
    )


def _copy_scores(study: Study, store: Store) -> None:
    store.write(ISSUED_SCORES.name, study.table(ISSUED_SCORES))
