"""Select the ZIPs with enough market data to be modelled, and impute their missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnpoint.columns import (
    ANNUAL_MEASURES,
    MARKET_MEASURES,
    SPARSE_MEASURES,
    exclude_columns,
)
from turnpoint.errors import DataError
from turnpoint.functions.arithmetic import all_not_null, ratio
from turnpoint.functions.gaps import longest_gap
from turnpoint.functions.literals import literal
from turnpoint.functions.periods import Period
from turnpoint.operators import histories
from turnpoint.operators.checks import require_columns
from turnpoint.operators.frames import derive, derive_once, project
from turnpoint.plans.panel import PANEL_MEASURES, panel_rows

STUDY_PERIOD = Period.parse("2018-01:2024-12")
MIN_COVERAGE = 0.80
LONG_GAP_MONTHS = 3

COVERAGE_COLUMNS = exclude_columns(MARKET_MEASURES, SPARSE_MEASURES)
GAP_COLUMNS = (
    "home_value_index",
    "homes_sold",
    "inventory_mom_pct",
    "inventory_yoy_pct",
)
SCREENED_MEASURES = (*COVERAGE_COLUMNS, *GAP_COLUMNS)
VERDICT_COLUMNS = (
    "market_coverage",
    "worst_streak",
    "worst_column",
    "any_missing_streak",
    "verdict",
)

# Exclude the rent index and the sparse market measures, which cover too few ZIPs to be modelled.
MODELLED_MEASURES = tuple(
    measure
    for measure in PANEL_MEASURES
    if not measure.startswith(("rent_", *SPARSE_MEASURES))
)


def screen_zips(
    panel: DataFrame,
    period: Period = STUDY_PERIOD,
    min_coverage: float = MIN_COVERAGE,
    long_gap_months: int = LONG_GAP_MONTHS,
) -> DataFrame:
    """Filter histories to ``period``, and add each ZIP's coverage, longest gaps and verdict.

    The verdict is the first of 'low_coverage', 'long_gap' and 'kept' that applies. Gaps are
    measured in calendar months, so a month with no entry also counts as missing.
    """
    available_measures = histories.measures(panel)
    coverage_cols = [
        column for column in COVERAGE_COLUMNS if column in available_measures
    ]
    if not coverage_cols:
        raise DataError(
            f"the panel has none of the market columns {', '.join(COVERAGE_COLUMNS)}"
        )
    require_columns(available_measures, GAP_COLUMNS, "the panel")

    values_expr = (
        f"concat({', '.join(f'history.{column}' for column in coverage_cols)})"
    )
    metrics_df = derive_once(
        derive(
            panel, history=f"filter(history, entry -> {period.holds('entry.month')})"
        ),
        market_coverage=ratio(
            f"size(array_compact({values_expr}))",
            f"{len(coverage_cols)} * size(history)",
        ),
        streaks=f"array({', '.join(_longest_missing_streak([column]) for column in GAP_COLUMNS)})",
        any_missing_streak=_longest_missing_streak(GAP_COLUMNS),
    )
    max_streak = "array_max(streaks)"
    verdict_expr = f"""CASE
        WHEN market_coverage < {literal(min_coverage)} THEN 'low_coverage'
        WHEN {max_streak} >= {long_gap_months} THEN 'long_gap'
        ELSE 'kept' END"""
    return derive(
        metrics_df.filter("market_coverage IS NOT NULL"),
        worst_streak=max_streak,
        worst_column=f"element_at({literal(GAP_COLUMNS)}, int(array_position(streaks, {max_streak})))",
        verdict=verdict_expr,
    ).drop("streaks")


def zip_verdicts(screened_df: DataFrame) -> DataFrame:
    """Return each ZIP's screening results, without its history."""
    return project(screened_df, "zip", *VERDICT_COLUMNS)


def kept_zips(screened_df: DataFrame) -> DataFrame:
    """Return the history and coverage of each ZIP that passed screening."""
    return project(
        screened_df.filter("verdict = 'kept'"), "zip", "history", "market_coverage"
    )


def modelled_rows(kept: DataFrame) -> DataFrame:
    """Explode `kept_zips` into one row per ZIP and month, dropping unmodelled measures."""
    return panel_rows(kept).drop(*exclude_columns(PANEL_MEASURES, MODELLED_MEASURES))


def impute_panel(
    kept: DataFrame, measures: Sequence[str] = MODELLED_MEASURES
) -> DataFrame:
    """Fill annual measures stepwise, linearly interpolate the others, and explode into rows.

    Every ZIP has the same months, so imputed national rates are identical across ZIPs.
    """
    return panel_rows(histories.fill_gaps(kept, measures, stepwise=ANNUAL_MEASURES))


def _longest_missing_streak(columns: Sequence[str]) -> str:
    """Return SQL for the longest run of consecutive months with any of ``columns`` missing."""
    is_complete = all_not_null(f"entry.{column}" for column in columns)
    complete_months = f"filter(history, entry -> {is_complete}).month"
    return longest_gap(
        complete_months, "get(history, 0).month", "try_element_at(history, -1).month"
    )
