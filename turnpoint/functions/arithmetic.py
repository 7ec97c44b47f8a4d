"""Row-wise arithmetic that returns null for a null operand or division by zero."""

from __future__ import annotations

from collections.abc import Iterable

from turnpoint.functions.literals import literal


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``."""
    return f"try_divide({numerator}, {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Return a percentage of two counts; multiplying first avoids rounding error at thresholds."""
    return ratio(f"100D * ({numerator})", denominator)


def growth(current: str, previous: str, in_percent: bool = False) -> str:
    """Return the relative change from ``previous`` to ``current``, as a fraction or percentage."""
    change = f"({ratio(current, previous)} - 1)"
    return f"(100 * {change})" if in_percent else change


def clip(value: str, low: str, high: str) -> str:
    """Clip a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return f"IF({value} < {low}, {low}, IF({value} > {high}, {high}, {value}))"


def weighted_sum(values: Iterable[str], weights: Iterable[float]) -> str:
    """Return the sum of the values multiplied by constant weights."""
    terms = [
        f"{literal(weight)} * {value}"
        for value, weight in zip(values, weights)
        if weight
    ]
    return f"({' + '.join(terms) or '0D'})"


def all_not_null(columns: Iterable[str]) -> str:
    """Check that every column is non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def any_not_null(columns: Iterable[str]) -> str:
    """Check that at least one column is non-null; false if ``columns`` is empty."""
    return (
        "("
        + (" OR ".join(f"{column} IS NOT NULL" for column in columns) or "false")
        + ")"
    )


def count_missing(columns: Iterable[str]) -> str:
    """Count the nulls across the given columns in each row."""
    return "(" + " + ".join(f"int({column} IS NULL)" for column in columns) + ")"
