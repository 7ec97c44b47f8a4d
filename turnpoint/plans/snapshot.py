"""Build the dashboard snapshot of the latest published ZIP scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnpoint.columns import CLUSTER_COLUMNS, DIRECTION_PROBABILITIES, KEY
from turnpoint.functions.literals import literal
from turnpoint.functions.periods import Period
from turnpoint.functions.scores import NET_DIRECTION, direction_name
from turnpoint.operators.bounded import collect_aggregates
from turnpoint.operators.frames import project
from turnpoint.sources.zips import with_location


def latest_month(issued_df: DataFrame, model_name: str) -> Period:
    """Collect a model's latest score month as a constant, so scans can prune all other months."""
    scores_df = issued_df.filter(f"model_name = {literal(model_name)}")
    month = collect_aggregates(scores_df, month="max(score_month)")["month"]
    return Period(month, month)


def build_snapshot(scores_df: DataFrame, places_df: DataFrame) -> DataFrame:
    """Enrich one month's scores with each ZIP's location and predicted direction."""
    return project(
        with_location(scores_df, places_df),
        *KEY,
        *CLUSTER_COLUMNS,
        "state",
        "place",
        "prob_transition",
        "bround(100 * prob_transition, 1) AS score_pct",
        *DIRECTION_PROBABILITIES,
        net_direction=NET_DIRECTION,
        direction=direction_name(NET_DIRECTION),
    )


def select_markets(
    snapshot_df: DataFrame, states: Sequence[str] | None, clusters: Sequence[str] | None
) -> DataFrame:
    """Filter the snapshot to the given states and clusters; None disables that filter."""
    for column, allowed_values in (("state", states), ("cluster_name", clusters)):
        if allowed_values is not None:
            snapshot_df = snapshot_df.filter(col(column).isin(list(allowed_values)))
    return snapshot_df
