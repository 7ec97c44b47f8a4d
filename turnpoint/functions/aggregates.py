"""Aggregate expressions that Spark lacks or defines differently."""

from __future__ import annotations

from collections.abc import Collection

from turnpoint.functions.arithmetic import ratio


def share(condition: str) -> str:
    """Return the fraction of rows in a group that satisfy the condition."""
    return ratio(f"count_if({condition})", "count(*)")


def is_non_constant(value: str) -> str:
    """Check for at least two distinct values; rounding makes a zero-variance test unreliable."""
    return f"(min({value}) < max({value}))"


def sample_skewness(value: str) -> str:
    """Return bias-corrected skewness: null for fewer than three values, 0 if all are equal."""
    n = f"double(count({value}))"
    corrected = f"skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    return f"CASE WHEN {n} < 3 THEN NULL WHEN {is_non_constant(value)} THEN {corrected} ELSE 0D END"


def accuracy(actual: str, predicted: str) -> str:
    """Return the fraction of correct predictions, or 0 if there are no predictions."""
    return _zero_if_null(
        ratio(f"count_if({actual} = {predicted})", f"count({predicted})")
    )


def precision(actual: str, predicted: str, label: int) -> str:
    """Return the precision for ``label``, or 0 if it is never predicted."""
    return _zero_if_null(
        ratio(
            _true_positives(actual, predicted, label),
            f"count_if({predicted} = {label})",
        )
    )


def recall(actual: str, predicted: str, label: int) -> str:
    """Return the recall for ``label``, or 0 if its support is zero."""
    return _zero_if_null(
        ratio(
            _true_positives(actual, predicted, label),
            _support(actual, predicted, label),
        )
    )


def f1(actual: str, predicted: str, label: int) -> str:
    """Return the harmonic mean of `precision` and `recall`."""
    denominator = (
        f"{_support(actual, predicted, label)} + count_if({predicted} = {label})"
    )
    return _zero_if_null(
        ratio(f"2 * {_true_positives(actual, predicted, label)}", denominator)
    )


def macro_f1(actual: str, predicted: str, labels: Collection[int]) -> str:
    """Return the unweighted mean `f1` across labels, ignoring rows with a null prediction."""
    return f"(({' + '.join(f1(actual, predicted, label) for label in labels)}) / {len(labels)})"


def _true_positives(actual: str, predicted: str, label: int) -> str:
    return f"count_if({actual} = {label} AND {predicted} = {label})"


def _support(actual: str, predicted: str, label: int) -> str:
    return f"count_if({actual} = {label} AND {predicted} IS NOT NULL)"


def _zero_if_null(value: str) -> str:
    return f"coalesce({value}, 0D)"
