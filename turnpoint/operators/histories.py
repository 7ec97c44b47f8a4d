"""Operators for nested panels: one row per ZIP, with a ``history`` array of monthly structs.

Row size is bounded by the number of calendar months. Operations on a ZIP's full time series, such
as assessing or filling gaps, become projections instead of the multiple sorts and window passes
that long format requires.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from turnpoint.columns import KEY, exclude_columns
from turnpoint.functions import gaps
from turnpoint.functions.literals import quoted, named_struct
from turnpoint.operators.checks import require_unique_key_expr
from turnpoint.operators.frames import derive, project, summarize


def pack_histories(
    panel: DataFrame, by: Sequence[str] = ("zip",), subject: str = "the panel"
) -> DataFrame:
    """Collect each group's rows into a history sorted by month. Duplicate months raise an error."""
    fields = map(quoted, ("month", *exclude_columns(panel.columns, (*by, *KEY))))
    entries = project(panel, *by, entry=f"struct({', '.join(fields)})")
    if by:
        # Shuffle first: map-side aggregation would add a sort without reducing the data.
        entries = entries.repartition(*by)
    packed = summarize(entries, by, history="collect_list(entry)")
    duplicate_count = "size(history) - size(array_distinct(history.month))"
    validated = require_unique_key_expr(
        "sort_array(history)", duplicate_count, [*by, "month"], subject
    )
    return derive(packed, history=validated)


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode histories into one row per ZIP and month, repeating ZIP-level columns on each row."""
    # With plain inline, Spark adds an empty-array filter that recomputes every history.
    other_cols = exclude_columns(histories.columns, ("zip", "history"))
    return project(histories, "zip", "inline_outer(history)", *other_cols).filter(
        "month IS NOT NULL"
    )


def measures(histories: DataFrame) -> tuple[str, ...]:
    """Return the names of the non-key fields in the ``history`` structs."""
    return exclude_columns(histories.schema["history"].dataType.elementType.names, KEY)


def histories_from_arrays(rows: DataFrame, array_exprs: Mapping[str, str]) -> DataFrame:
    """Build each ZIP's history from named arrays of equal length."""
    arrays = project(rows, "zip", **array_exprs)
    return project(arrays, "zip", history=f"arrays_zip({', '.join(array_exprs)})")


def align_to_calendar(history: str, fields: Sequence[str], calendar: str) -> str:
    """Return SQL that reindexes a history to a contiguous calendar, null-filling missing months."""
    in_range = f"entry.month >= get({calendar}, 0) AND entry.month <= try_element_at({calendar}, -1)"
    existing_entries = f"filter(coalesce({history}, array()), entry -> {in_range})"
    missing_months = f"array_except({calendar}, coalesce({history}.month, array()))"
    null_entry = named_struct(month="day", **dict.fromkeys(fields, "double(NULL)"))
    return f"sort_array(concat({existing_entries}, transform({missing_months}, day -> {null_entry})))"


def fill_gaps(
    histories: DataFrame, fields: Sequence[str], stepwise: Sequence[str] = ()
) -> DataFrame:
    """Select ``fields`` and impute their nulls within each ZIP, preserving observed values.

    Interior gaps are linearly interpolated, or forward-filled for ``stepwise`` fields. Leading and
    trailing nulls take the nearest observed value. A field with no observations in a ZIP stays
    null.
    """
    strategies = {
        "lines": (gaps.interpolated, exclude_columns(fields, stepwise)),
        "steps": (gaps.held, [field for field in fields if field in stepwise]),
    }
    filled = {}
    for name, (fill_fn, group) in strategies.items():
        if group:
            series = ", ".join(f"history.{field}" for field in group)
            histories = derive(
                histories, **{name: f"transform(array({series}), s -> {fill_fn('s')})"}
            )
            filled |= {field: f"{name}[{index}]" for index, field in enumerate(group)}
    return histories_from_arrays(
        histories, {"month": "history.month"} | {f: filled[f] for f in fields}
    )
