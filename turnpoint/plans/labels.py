"""Transition labels: how much a ZIP's next twelve months differ from its previous twelve.

Three signals are compared before and after each month. Their standardised deltas are averaged
into a score, whose top quartile is labelled heating and whose bottom quartile cooling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from turnpoint.columns import DIRECTIONS, KEY, LABELS
from turnpoint.functions import series
from turnpoint.functions.arithmetic import all_not_null
from turnpoint.functions.literals import literal, without_codegen
from turnpoint.operators.bounded import collect_aggregates
from turnpoint.operators.frames import derive, project
from turnpoint.operators.quantiles import column_quantiles
from turnpoint.operators.scaling import Scale, fit_scales
from turnpoint.plans.features import MODELING_FEATURES, with_annual_growth
from turnpoint.storage import materialize

HORIZON = 12
SIGNALS = {
    "price": "home_value_yoy_pct",
    "inventory": "inventory_mom_pct",
    "competitiveness": "pct_sold_above_list",
}
# Falling inventory indicates a heating market, so this signal's sign is inverted.
INVERTED_SIGNAL = "inventory"
LABEL_QUANTILES = (0.25, 0.75)
# Accuracy for percentile_approx: the relative rank error is at most 1/10,000.
THRESHOLD_ACCURACY = 10_000

FORWARD_MEANS, DELTAS, Z_SCORES = (
    tuple(f"{prefix}_{signal}" for signal in SIGNALS)
    for prefix in ("fwd", "delta", "z")
)
DIRECTION_COUNTS = {
    f"n_{name}": f"count_if(transition_direction = {direction})"
    for direction, name in DIRECTIONS.items()
}
_IS_COMPLETE = without_codegen(all_not_null(MODELING_FEATURES))


@dataclass(frozen=True)
class Thresholds:
    """Label thresholds: scores <= ``lower`` are cooling and scores >= ``upper`` are heating."""

    lower: float | None
    upper: float | None

    @classmethod
    def exact(cls, scored_df: DataFrame) -> Thresholds:
        """Compute the exact lower and upper quartiles of ``transition_score``."""
        return cls(*column_quantiles(scored_df, "transition_score", *LABEL_QUANTILES))

    @classmethod
    def estimated(cls, scored_df: DataFrame) -> Thresholds:
        """Approximate the lower and upper quartiles of ``transition_score`` in a single pass."""
        sql_args = f"transition_score, {literal(LABEL_QUANTILES)}, {THRESHOLD_ACCURACY}"
        quartiles = collect_aggregates(
            scored_df, quartiles=f"percentile_approx({sql_args})"
        )["quartiles"]
        return cls(*(quartiles or (None, None)))

    def label(self, scored_df: DataFrame) -> DataFrame:
        """Add both label columns, which are null if the score or the thresholds are null."""
        is_heating = f"transition_score >= double({literal(self.upper)})"
        is_cooling = f"transition_score <= double({literal(self.lower)})"
        return derive(
            scored_df,
            transition_next_12m=f"int({is_heating})",
            transition_direction=f"IF({is_cooling}, -1, int({is_heating}))",
        )


def with_signal_deltas(panel: DataFrame) -> DataFrame:
    """Add each signal's forward mean and delta, keeping rows with a full year on either side."""
    return _with_deltas(panel).filter(all_not_null(DELTAS))


def label_candidates(features_df: DataFrame) -> DataFrame:
    """Return the rows that can be scored; ``complete`` flags those with all modelling features."""
    deltas_df = with_signal_deltas(with_annual_growth(features_df))
    return derive(deltas_df, complete=_IS_COMPLETE)


def with_transition_score(deltas_df: DataFrame) -> DataFrame:
    """Add the deltas' z-scores and their mean, fitting the scales on rows with all three deltas."""
    return _score_deltas(
        deltas_df,
        fit_scales(deltas_df.filter(all_not_null(DELTAS)), DELTAS, sample=True),
    )


def lazy_modeling_rows(candidates_df: DataFrame) -> DataFrame:
    """Build the full `modeling_rows` lazily for one consumer, materializing only the deltas."""
    deltas_df = materialize(project(candidates_df, *DELTAS, "complete"))
    scales = fit_scales(deltas_df, DELTAS, sample=True)
    thresholds = Thresholds.exact(_score_deltas(deltas_df, scales).filter("complete"))
    labelled_df = thresholds.label(_score_deltas(candidates_df, scales))
    complete_df = labelled_df.filter("complete AND transition_direction IS NOT NULL")
    return project(complete_df, *KEY, *MODELING_FEATURES, *LABELS)


def _score_deltas(deltas_df: DataFrame, scales: dict[str, Scale]) -> DataFrame:
    z_score_exprs = {
        z_col: f"{'0 - ' if signal == INVERTED_SIGNAL else ''}{scales[delta_col].scaled(delta_col)}"
        for signal, delta_col, z_col in zip(SIGNALS, DELTAS, Z_SCORES)
    }
    mean_expr = f"({' + '.join(Z_SCORES)}) / {len(Z_SCORES)}"
    return derive(derive(deltas_df, **z_score_exprs), transition_score=mean_expr)


def materialize_and_score(deltas_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the deltas and ``extra_cols`` for later passes, then add transition scores."""
    return with_transition_score(
        materialize(project(deltas_df, *KEY, *FORWARD_MEANS, *DELTAS, *extra_cols))
    )


def with_labels(scored_df: DataFrame) -> DataFrame:
    """Label all rows using the quartiles of the complete rows, which therefore split 25:50:25."""
    thresholds = Thresholds.exact(scored_df.filter("complete"))
    return thresholds.label(scored_df).filter("transition_direction IS NOT NULL")


def modeling_rows(candidates_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Return complete candidates with ``input_cols`` and labels, omitting look-ahead columns."""
    return _select_complete_rows(
        with_labels(materialize_and_score(candidates_df, "complete", *input_cols)),
        input_cols,
    )


def features_and_modeling_rows(features_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all feature rows and their `modeling_rows`, both backed by one materialized table."""
    deltas_df = _with_deltas(with_annual_growth(features_df)).drop(*FORWARD_MEANS)
    materialized_df = materialize(derive(deltas_df, complete=_IS_COMPLETE))
    labelled_df = with_labels(
        with_transition_score(materialized_df.filter(all_not_null(DELTAS)))
    )
    return materialized_df.select(features_df.columns), _select_complete_rows(
        labelled_df, MODELING_FEATURES
    )


def _with_deltas(panel: DataFrame) -> DataFrame:
    forward_means = {
        f"fwd_{s}": series.frame_mean(column, 1, HORIZON)
        for s, column in SIGNALS.items()
    }
    past_means = {
        f"past_{s}": series.frame_mean(column, -HORIZON, -1)
        for s, column in SIGNALS.items()
    }
    delta_exprs = {
        f"delta_{signal}": f"fwd_{signal} - past_{signal}" for signal in SIGNALS
    }
    return derive(derive(panel, **forward_means, **past_means), **delta_exprs).drop(
        *past_means
    )


def _select_complete_rows(
    labelled_df: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    return project(labelled_df.filter("complete"), *KEY, *input_cols, *LABELS)
