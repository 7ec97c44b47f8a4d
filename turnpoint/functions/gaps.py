"""Measure and fill gaps in time series arrays with one element per month, null where missing."""

from __future__ import annotations

from turnpoint.functions.literals import let
from turnpoint.functions.periods import month_ordinal

_FORWARD_FILL_EXPR = "array_repeat(series[start - 1], beyond - start)"


def carried_forward(series: str) -> str:
    """Forward-fill nulls, leaving leading nulls unfilled."""
    return _fill_null_runs(series, leading="NULL", between=_FORWARD_FILL_EXPR)


def held(series: str) -> str:
    """Forward-fill nulls, and backfill leading nulls with the first non-null value."""
    return _fill_null_runs(series, leading="series[beyond]", between=_FORWARD_FILL_EXPR)


def interpolated(series: str) -> str:
    """Linearly interpolate interior nulls, and fill both ends with the nearest non-null value."""
    slope = "(series[beyond] - series[start - 1]) / (beyond - start + 1)"
    linear_fill = f"transform(sequence(1, beyond - start), step -> series[start - 1] + {slope} * step)"
    return _fill_null_runs(series, leading="series[beyond]", between=linear_fill)


def longest_gap(observed_months: str, first: str, last: str) -> str:
    """Return the longest gap, in months, in sorted ``observed_months`` from ``first`` to ``last``."""
    ordinals = f"transform({observed_months}, day -> {month_ordinal('day')})"
    padded = f"concat(array({month_ordinal(first)} - 1), {ordinals}, array({month_ordinal(last)} + 1))"
    diffs = "transform(marks, (mark, place) -> mark - get(marks, place - 1))"
    return let(f"array_max({diffs}) - 1", marks=padded)


def _fill_null_runs(series: str, leading: str, between: str) -> str:
    """Split the series into null and non-null runs ``[start, beyond)`` in one pass; fill nulls."""
    is_run_start = "place = 0 OR isnull(series[place]) <> isnull(series[place - 1])"
    fill_expr = f"""CASE
        WHEN series[start] IS NOT NULL OR size(starts) = 1
            THEN slice(series, start + 1, beyond - start)
        WHEN start = 0 THEN array_repeat({leading}, beyond)
        WHEN beyond = size(series) THEN {_FORWARD_FILL_EXPR}
        ELSE {between} END"""
    filled_run = let(
        fill_expr, beyond="coalesce(get(starts, number + 1), size(series))"
    )
    filled_series = let(
        f"flatten(transform(starts, (start, number) -> {filled_run}))",
        starts=f"filter(sequence(0, size(series) - 1), place -> {is_run_start})",
    )
    return let(
        f"IF(exists(series, value -> value IS NULL), {filled_series}, series)",
        series=series,
    )
