"""Observed outcomes of forecasts, computed from the raw feeds as soon as enough data exists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from turnpoint.columns import KEY, LABELS
from turnpoint.functions import series
from turnpoint.functions.arithmetic import growth
from turnpoint.functions.scores import NET_DIRECTION
from turnpoint.operators.frames import derive, latest_per_key, project, summarize
from turnpoint.operators.histories import explode_histories
from turnpoint.plans.labels import HORIZON, SIGNALS, Thresholds, with_transition_score
from turnpoint.sources.indexes import PackedIndex
from turnpoint.sources.scores import SCORE_COLUMNS
from turnpoint.storage import materialize

# Allow one missing month in a yearly mean, so the latest forecasts can be evaluated a month sooner.
MIN_MONTHS = HORIZON - 1


@dataclass(frozen=True)
class Validation:
    """Issued scores joined to their outcomes, and the thresholds used to label those outcomes."""

    rows: DataFrame
    thresholds: Thresholds

    @property
    def evaluable(self) -> DataFrame:
        """The rows whose outcome is known."""
        return self.rows.filter("actual_transition IS NOT NULL")


def observed_deltas(home_values: PackedIndex, market_df: DataFrame) -> DataFrame:
    """Compute each signal's forward 12-row mean minus its trailing one, per ZIP and month."""
    price_df = _with_forward_filled_growth(
        explode_histories(home_values.histories()), home_values.column, HORIZON, "price"
    )
    inventory_df = _with_forward_filled_growth(market_df, "inventory", 1, "inventory")
    unioned_df = project(
        price_df.filter("price IS NOT NULL"), *KEY, "price"
    ).unionByName(
        project(
            inventory_df, *KEY, "inventory", competitiveness="pct_sold_above_list"
        ).filter("competitiveness IS NOT NULL"),
        allowMissingColumns=True,
    )
    # Express the full outer join as an aggregation so it can share a shuffle with the windows.
    signals_df = summarize(
        unioned_df.repartition("zip"), KEY, **{s: f"max({s})" for s in SIGNALS}
    )

    def build_delta_expr(signal: str) -> str:
        forward_mean = series.frame_mean(signal, 1, HORIZON, MIN_MONTHS)
        return (
            f"{forward_mean} - {series.frame_mean(signal, 1 - HORIZON, 0, MIN_MONTHS)}"
        )

    return project(
        signals_df,
        *KEY,
        **{f"delta_{signal}": build_delta_expr(signal) for signal in SIGNALS},
    )


def validate_scores(scores_df: DataFrame, deltas_df: DataFrame) -> Validation:
    """Join scores to their outcomes and label them using the quartiles of those outcomes."""
    outcomes_df = with_transition_score(
        materialize(scores_df.join(deltas_df.hint("merge"), list(KEY)))
    )
    thresholds = Thresholds.exact(outcomes_df)
    labelled_df = project(
        thresholds.label(outcomes_df),
        *KEY,
        *SCORE_COLUMNS,
        net_direction=NET_DIRECTION,
        composite_score="transition_score",
        actual_transition="transition_next_12m",
        actual_direction="transition_direction",
    )
    return Validation(labelled_df, thresholds)


def merge_labels(original_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Merge labels into one row per ZIP-month with its ``vintage``; originals take precedence."""
    validated_df = project(
        outcomes_df.filter("actual_transition IS NOT NULL"),
        *KEY,
        transition_next_12m="actual_transition",
        transition_direction="actual_direction",
        vintage="'validated'",
    )
    unioned_df = project(original_df, *KEY, *LABELS, vintage="'original'").unionByName(
        validated_df
    )
    return latest_per_key(unioned_df, KEY, ["vintage = 'original'"])


def _with_forward_filled_growth(
    monthly_df: DataFrame, value_col: str, lag_rows: int, output_col: str
) -> DataFrame:
    filled_df = derive(monthly_df, padded=series.forward_fill(value_col))
    return derive(
        filled_df,
        **{output_col: growth("padded", series.lag("padded", lag_rows), True)},
    )
