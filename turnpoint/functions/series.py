"""Window expressions over each ZIP's monthly time series.

They expect one row per ``zip`` and ``month``, so window size is bounded by the number of months.
All of them use the same partition key, so any number of them needs only one shuffle.
"""

from __future__ import annotations

from turnpoint.functions.periods import month_ordinal

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def row_index() -> str:
    """Return the zero-based row index within each ZIP."""
    return f"(row_number() {_over()} - 1)"


def lag(value: str, offset: int) -> str:
    """Return the value ``offset`` rows before the current row."""
    return f"lag({value}, {offset}) {_over()}"


def calendar_lag(value: str, months: int) -> str:
    """Return the value exactly ``months`` months earlier, or null if that month has no row."""
    frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
    return f"max({value}) {_over(frame, order=month_ordinal())}"


def difference(value: str) -> str:
    """Return the difference from the previous row."""
    return f"({value} - {lag(value, 1)})"


def forward_fill(value: str) -> str:
    """Fill nulls with the most recent non-null value."""
    return f"last({value}, true) {_over(_CUMULATIVE_FRAME)}"


def frame_mean(value: str, start: int, end: int, min_values: int | None = None) -> str:
    """Return the mean over row offsets ``start`` to ``end``; by default all must be non-null."""
    frame = _frame(start, end)
    window_size = end - start + 1
    if min_values is None:
        return f"IF(count({value}) {frame} = {window_size}, sum({value}) {frame} / {window_size}, NULL)"
    return f"IF(count({value}) {frame} >= {min_values}, avg({value}) {frame}, NULL)"


def rolling_mean(value: str, window_size: int) -> str:
    """Return the trailing mean, current row included; requires ``window_size`` non-null values."""
    return frame_mean(value, 1 - window_size, 0)


def rolling_std(value: str, window_size: int) -> str:
    """Return the trailing sample standard deviation; requires ``window_size`` non-null values."""
    frame = _frame(1 - window_size, 0)
    return f"IF(count({value}) {frame} = {window_size}, stddev_samp({value}) {frame}, NULL)"


def _frame(start: int, end: int) -> str:
    return _over(f"ROWS BETWEEN {_bound(start)} AND {_bound(end)}")


def _bound(offset: int) -> str:
    if offset == 0:
        return "CURRENT ROW"
    return f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"


def _over(frame: str = "", order: str = "month") -> str:
    return f"OVER (PARTITION BY zip ORDER BY {order} {frame})"
