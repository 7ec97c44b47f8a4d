"""Overview of the latest scores: snapshot table, KPIs, rankings and map layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from turnpoint.functions.arithmetic import clip
from turnpoint.functions.literals import literal
from turnpoint.functions.parsing import finite_or_null
from turnpoint.functions.scores import HIGH_SCORE, round_for_ranking
from turnpoint.operators.frames import derive, project, summarize, union_all
from turnpoint.operators.ordering import (
    top_rows,
    with_group_row_number,
    with_row_number,
)
from turnpoint.operators.profiling import TOTAL, with_totals
from turnpoint.operators.quantiles import exact_quantiles
from turnpoint.plans.snapshot import select_markets
from turnpoint.plans.study import Source, Study
from turnpoint.session import run_concurrently
from turnpoint.sources import boundaries
from turnpoint.sources.tables import BOUNDARY_FILES
from turnpoint.storage import Store, materialize

__all__ = [
    "zip_snapshot",
    "snapshot_kpis",
    "top_opportunities",
    "top_movers",
    "map_layer",
    "signal_page_publish",
]

NUM_TOP_MOVERS = 15

_MAP_VALUES = {
    "map_score": f"coalesce({clip(finite_or_null('prob_transition'), '0D', '1D')}, 0D)",
    "map_direction": f"coalesce({clip(finite_or_null('net_direction'), '-1D', '1D')}, 0D)",
}
_MAP_PROPERTIES = ("zip", "place", "cluster_name", *_MAP_VALUES)


def zip_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ZIP's latest champion model score and direction, with its place and state."""
    return Study.of(spark, source).snapshot


def snapshot_kpis(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = HIGH_SCORE,
    states: Sequence[str] | None = None,
    clusters: Sequence[str] | None = None,
) -> DataFrame:
    """Compute KPIs by state and cluster, with subtotals and a grand total labeled 'All'."""
    group_cols = ["state", "cluster_name"]
    selected_df = select_markets(Study.of(spark, source).snapshot, states, clusters)
    expanded_df = with_totals(
        materialize(
            project(
                selected_df,
                *group_cols,
                "prob_transition",
                "net_direction",
                "direction",
            )
        ),
        group_cols,
    )
    kpis_df = summarize(
        expanded_df,
        group_cols,
        n_zips="count(*)",
        n_high=f"count_if(prob_transition >= {literal(threshold)})",
        avg_score="avg(prob_transition)",
        n_heating="count_if(direction = 'Heating')",
        n_cooling="count_if(direction = 'Cooling')",
        avg_net="avg(net_direction)",
    )
    return project(
        kpis_df.join(
            exact_quantiles(
                expanded_df, group_cols, {"median_score": 0.5}, "prob_transition"
            ),
            group_cols,
        ),
        *group_cols,
        "n_zips",
        "n_high",
        "avg_score",
        "median_score",
        "n_heating",
        "n_cooling",
        n_stable="n_zips - n_heating - n_cooling",
        avg_net="avg_net",
    )


def top_opportunities(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = HIGH_SCORE,
    states: Sequence[str] | None = None,
    clusters: Sequence[str] | None = None,
) -> DataFrame:
    """Rank all ZIPs whose latest score is at or above the threshold, highest score first."""
    output_cols = ("place", "state", "cluster_name", "prob_transition", "score_pct")
    selected_df = select_markets(Study.of(spark, source).snapshot, states, clusters)
    high_score_df = project(
        selected_df.filter(f"prob_transition >= {literal(threshold)}"),
        "zip",
        *output_cols,
    )
    return project(
        with_row_number(high_score_df, [desc("prob_transition"), "zip"], "position"),
        "zip",
        "position",
        *output_cols,
    )


def top_movers(
    spark: SparkSession,
    source: Source,
    *,
    count: int = NUM_TOP_MOVERS,
    states: Sequence[str] | None = None,
    clusters: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ZIPs with the highest (heating) and lowest (cooling) net direction."""
    output_cols = (
        "zip",
        "state",
        "cluster_name",
        "net_direction",
        "prob_up",
        "prob_down",
    )
    selected_df = select_markets(Study.of(spark, source).snapshot, states, clusters)
    non_null_df = project(selected_df.filter("net_direction IS NOT NULL"), *output_cols)
    ranked_dfs = (
        derive(top_rows(non_null_df, order, count), side=literal(direction))
        for direction, order in _mover_sort_orders().items()
    )
    return project(union_all(ranked_dfs), "side", "position", *output_cols)


def map_layer(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    states: Sequence[str] | None = None,
    clusters: Sequence[str] | None = None,
) -> DataFrame:
    """Join the latest scores to ZIP boundaries for the maps.

    Writes matched ZIPs as line-delimited GeoJSON features, plus a table of ZIPs with no geometry.
    """
    layer_df = _publish_map(
        Study.of(spark, source), Store(spark, output_dir), states, clusters
    )
    return project(layer_df, *_MAP_PROPERTIES, "has_shape", "geometry_type", "n_points")


def signal_page_publish(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    threshold: float = HIGH_SCORE,
    states: Sequence[str] | None = None,
    clusters: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the map, opportunities and movers for every state and cluster filter combination.

    Each filter is a single value or 'All', and each combination is ranked independently. If
    ``states`` or ``clusters`` is given, only that selection is published. Boundaries of the
    selected ZIPs (all by default) are written as GeoJSON features.
    """
    store = Store(spark, output_dir)
    filter_cols = ["state_choice", "cluster_choice"]
    layer_df = _publish_map(Study.of(spark, source), store, states, clusters)
    output_cols = (
        "zip",
        "place",
        "prob_transition",
        "net_direction",
        *_MAP_VALUES,
        "has_shape",
    )
    if states is None and clusters is None:
        base_df = project(
            layer_df, *output_cols, state_choice="state", cluster_choice="cluster_name"
        )
        page_df = with_totals(base_df, filter_cols)
    else:
        filter_labels = (
            TOTAL if values is None else ", ".join(values)
            for values in (states, clusters)
        )
        page_df = project(
            layer_df,
            *output_cols,
            **dict(zip(filter_cols, map(literal, filter_labels))),
        )

    join_keys = [*filter_cols, "zip"]
    high_score_df = page_df.filter(f"prob_transition >= {literal(threshold)}").select(
        *join_keys, "prob_transition"
    )
    score_order = [desc("prob_transition"), "zip"]
    rankings = {
        "opportunity": with_group_row_number(
            high_score_df, filter_cols, score_order, "position"
        )
    }
    for direction, order in _mover_sort_orders().items():
        row_number = F.row_number().over(
            Window.partitionBy(*filter_cols).orderBy(*order)
        )
        movers_df = page_df.filter("net_direction IS NOT NULL").withColumn(
            "position", row_number
        )
        rankings[direction] = movers_df.filter(f"position <= {NUM_TOP_MOVERS}")
    for name, ranked_df in rankings.items():
        page_df = page_df.join(
            project(ranked_df, *join_keys, **{f"{name}_position": "position"}),
            join_keys,
            "left",
        )
    return store.write("signal_page", page_df)


def _mover_sort_orders() -> dict[str, list[Column | str]]:
    net_direction = expr(round_for_ranking("net_direction"))
    return {
        "heating": [net_direction.desc(), "zip"],
        "cooling": [net_direction.asc(), "zip"],
    }


def _publish_map(
    study: Study,
    store: Store,
    states: Sequence[str] | None,
    clusters: Sequence[str] | None,
) -> DataFrame:
    """Write the selected markets' map layer and return their snapshot rows with boundaries."""
    selected_df = derive(
        select_markets(study.snapshot, states, clusters), **_MAP_VALUES
    )
    boundaries_df = boundaries.zip_boundaries(
        boundaries.parse_collections(study.table(BOUNDARY_FILES))
    )
    joined_df = selected_df.join(boundaries_df.hint("merge"), "zip", "left")
    layer_df = materialize(derive(joined_df, has_shape="geometry_type IS NOT NULL"))
    geojson_df = boundaries.as_geojson_features(
        layer_df.filter("has_shape"), _MAP_PROPERTIES
    )
    unmatched_df = project(layer_df.filter("NOT has_shape"), *_MAP_PROPERTIES)
    run_concurrently(
        store.spark,
        lambda: store.write_files("map_features", geojson_df.write.text),
        lambda: store.write("zips_without_shape", unmatched_df),
    )
    return layer_df
