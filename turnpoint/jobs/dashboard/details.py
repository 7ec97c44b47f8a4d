"""ZIP-level detail views: history, score explanations and comparisons."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from turnpoint.columns import KEY
from turnpoint.errors import DataError
from turnpoint.functions.arithmetic import all_not_null
from turnpoint.functions.literals import literal
from turnpoint.functions.periods import Period
from turnpoint.functions.scores import NET_DIRECTION, direction_name, round_for_ranking
from turnpoint.ml.folds import FIRST_MODEL_MONTH
from turnpoint.operators.bounded import (
    create_local_dataframe,
    materialize_summary,
    summary_rows,
)
from turnpoint.operators.frames import derive, latest_per_key, project, summarize
from turnpoint.operators.ordering import top_rows
from turnpoint.plans.production import PRODUCTION_FEATURES
from turnpoint.plans.snapshot import select_markets
from turnpoint.plans.study import Source, Study
from turnpoint.sources.cards import MONTHLY_MODEL
from turnpoint.sources.scores import model_scores
from turnpoint.storage import Store, materialize

__all__ = [
    "zip_vs_segment_history",
    "local_explanations",
    "global_driver_ranking",
    "zip_head_to_head",
    "zip_deep_dive",
]

log = logging.getLogger(__name__)

CHARTED_FEATURES = (
    "home_value_mom_pct",
    "home_value_accel",
    "home_value_vs_baseline",
    "home_value_mom_3m_avg",
    "home_value_mom_12m_avg",
    "inventory_mom_12m_avg",
    "avg_sale_to_list_ratio_lag6",
    "pct_sold_above_list_lag6",
    "inventory_yoy_pct",
    "dom_vs_baseline",
)
COMPARISON_ZIP_COUNTS = range(2, 5)
MAX_COMPARISON_FEATURES = 8


def zip_vs_segment_history(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = CHARTED_FEATURES,
    zips: Sequence[str] | None = None,
) -> DataFrame:
    """Return each ZIP's monthly score and features alongside segment-wide feature averages."""
    study = Study.of(spark, source)
    is_eligible = (
        f"{Period(FIRST_MODEL_MONTH).holds()} AND {all_not_null(PRODUCTION_FEATURES)}"
    )
    segmented_df = study.production_features.filter(is_eligible).join(
        study.segments, "zip"
    )
    history_df = materialize(project(segmented_df, *KEY, "cluster_name", *features))
    group_cols = ["cluster_name", "month"]
    segment_avg_df = materialize_summary(
        summarize(
            history_df,
            group_cols,
            **{f"{f}_segment_avg": f"avg({f})" for f in features},
        )
    )
    scores_df = model_scores(study.served_scores, MONTHLY_MODEL, ("prob_transition",))
    return project(
        _filter_zips(history_df, zips)
        .join(scores_df, list(KEY), "left")
        .join(segment_avg_df, group_cols),
        *KEY,
        "cluster_name",
        "prob_transition",
        *(
            column
            for feature in features
            for column in (feature, f"{feature}_segment_avg")
        ),
    )


def local_explanations(
    spark: SparkSession,
    source: Source,
    *,
    zips: Sequence[str] | None = None,
    month: date | None = None,
) -> DataFrame:
    """Return the feature contributions to each ZIP's score for its latest or a given month."""
    scores_df = _filter_zips(_get_scores_with_drivers(Study.of(spark, source)), zips)
    scores_df = scores_df.filter(Period(month, month).holds())
    drivers_df = latest_per_key(scores_df, ["zip"], ["month"]).selectExpr(
        *KEY, "inline(drivers)"
    )
    window_spec = "PARTITION BY zip ORDER BY abs(phi) DESC, feature"
    return derive(
        drivers_df,
        position=f"row_number() OVER ({window_spec})",
        raises_score="phi > 0",
    )


def global_driver_ranking(
    spark: SparkSession, source: Source, *, count: int = 15
) -> DataFrame:
    """Rank features by mean absolute contribution to served scores across all ZIPs and months."""
    scores_df = _get_scores_with_drivers(Study.of(spark, source)).dropDuplicates(
        list(KEY)
    )
    importance_df = summarize(
        scores_df.selectExpr("inline(drivers)"),
        ["feature"],
        n_rows="count(*)",
        mean_abs_phi="avg(abs(phi))",
    )
    ranked_df = top_rows(importance_df, [desc("mean_abs_phi"), "feature"], count)
    return project(ranked_df, "feature", "position", "n_rows", "mean_abs_phi")


def zip_head_to_head(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    zips: Sequence[str] | None = None,
) -> DataFrame:
    """Compare the latest scores and drivers of two to four ZIPs, by default the top two by score.

    Also writes their monthly score histories.
    """
    study = Study.of(spark, source)
    selected_df = materialize(_rank_selected_zips(study.snapshot, zips))
    found_zips = [row["zip"] for row in summary_rows(selected_df.select("zip"))]
    if zips is not None and set(found_zips) != set(zips):
        raise DataError(
            f"there is no current score for {', '.join(sorted(set(zips) - set(found_zips)))}"
        )

    scores_df = study.served_scores.filter(col("zip").isin(found_zips))
    model = study.served_model
    Store(spark, output_dir).write(
        "compared_score_histories", model_scores(scores_df, model)
    )
    explained_df = scores_df.filter("size(drivers) > 0")
    drivers_df = model_scores(
        explained_df, model, ("drivers",), study.served_month
    ).drop("month")
    features_expr = (
        f"cast({literal(_get_top_features(drivers_df) or None)} AS ARRAY<STRING>)"
    )
    phi_expr = f"transform({features_expr}, name -> try_element_at(map_from_entries(drivers), name))"
    return project(
        selected_df.join(drivers_df, "zip", "left"),
        "zip",
        "position",
        "place",
        "cluster_name",
        "score_pct",
        "net_direction",
        "prob_up",
        "prob_stable",
        "prob_down",
        explained="drivers IS NOT NULL",
        top_features=features_expr,
        top_phi=f"IF(drivers IS NULL, NULL, {phi_expr})",
    )


def zip_deep_dive(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    zips: Sequence[str] | None = None,
    month: date | None = None,
    states: Sequence[str] | None = None,
    clusters: Sequence[str] | None = None,
) -> DataFrame:
    """Return each current ZIP's score, direction and ranked drivers for a month (default: all).

    ``is_default`` flags the latest month with an explanation, which the ZIP's page shows first.
    Also writes the selected ZIPs' histories with segment averages, and ZIPs with no explanation.
    """
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    markets_df = _filter_zips(select_markets(study.snapshot, states, clusters), zips)
    selected_df = materialize(
        markets_df.select("zip", "place", "state", "cluster_name")
    )
    score_cols = ("prob_transition", "prob_up", "prob_down", "drivers")
    scores_df = model_scores(
        _filter_zips(study.served_scores, zips), MONTHLY_MODEL, score_cols
    )
    sorted_drivers = (
        "array_sort(transform(drivers, d -> struct(-abs(d.phi) AS rank, d AS reason)))"
    )
    ranked_df = derive(
        scores_df.hint("merge").join(selected_df, "zip"),
        explained="coalesce(size(drivers) > 0, false)",
        reasons=f"IF(size(drivers) > 0, {sorted_drivers}.reason, NULL)",
    )
    details_df = project(
        ranked_df,
        *KEY,
        *selected_df.columns[1:],
        "prob_transition",
        net_direction=NET_DIRECTION,
        direction=direction_name(NET_DIRECTION),
        explained="explained",
        features="reasons.feature",
        phi="reasons.phi",
        phi_total="aggregate(reasons.phi, 0D, (total, phi) -> total + phi)",
        is_default="month <=> max(IF(explained, month, NULL)) OVER (PARTITION BY zip)",
    )
    details_df = materialize(details_df.filter(Period(month, month).holds()))

    requested_df = (
        selected_df[["zip"]]
        if zips is None
        else create_local_dataframe(spark, zip(set(zips)), "zip STRING")
    )
    outputs = {
        "chosen_zip_histories": zip_vs_segment_history(spark, study).join(
            selected_df, "zip", "semi"
        ),
        "zips_without_explanation": requested_df.join(
            details_df.filter("explained"), "zip", "anti"
        ),
    }
    unexplained_count = store.write_all(outputs)["zips_without_explanation"].count()
    if unexplained_count:
        log.warning("%d of the chosen ZIPs have no explanation", unexplained_count)
    return details_df


def _filter_zips(rows: DataFrame, zips: Sequence[str] | None) -> DataFrame:
    return rows if zips is None else rows.filter(col("zip").isin(list(zips)))


def _rank_selected_zips(
    snapshot_df: DataFrame, zips: Sequence[str] | None
) -> DataFrame:
    score_order = [desc("prob_transition"), "zip"]
    if zips is None:
        return top_rows(snapshot_df, score_order, COMPARISON_ZIP_COUNTS[0])
    if len(set(zips)) not in COMPARISON_ZIP_COUNTS:
        raise ValueError(
            f"choose {COMPARISON_ZIP_COUNTS[0]} to {COMPARISON_ZIP_COUNTS[-1]} different ZIPs"
        )
    return top_rows(
        snapshot_df.filter(col("zip").isin(list(zips))), score_order, len(zips)
    )


def _get_top_features(reasons: DataFrame) -> list[str]:
    drivers_df = reasons.selectExpr("inline(drivers)")
    importance_df = summarize(
        drivers_df, ["feature"], weight=round_for_ranking("avg(abs(phi))")
    )
    top_df = importance_df.orderBy(desc("weight"), "feature").limit(
        MAX_COMPARISON_FEATURES
    )
    return [row["feature"] for row in summary_rows(top_df)]


def _get_scores_with_drivers(study: Study) -> DataFrame:
    scores_df = study.served_scores.filter(f"model_name = {literal(MONTHLY_MODEL)}")
    return project(
        scores_df.filter("size(drivers) > 0"), "zip", "score_month AS month", "drivers"
    )
