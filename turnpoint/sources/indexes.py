"""Home value and rent indexes, published in wide format: a row per ZIP and a column per month.

Each ZIP's time series stays packed in a single array during deduplication and joins, so those
shuffles move one row per ZIP instead of one per month.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from turnpoint.errors import DataError
from turnpoint.functions.literals import literal, quoted
from turnpoint.functions.parsing import finite_or_null
from turnpoint.functions.periods import month_end
from turnpoint.operators.frames import latest_per_key, project
from turnpoint.operators.histories import histories_from_arrays
from turnpoint.sources.tables import MONTH_COLUMN_PATTERN
from turnpoint.sources.zips import with_clean_zip


@dataclass(frozen=True)
class PackedIndex:
    """An index with one row per ``zip`` and an array ``column`` aligned with ``months``."""

    rows: DataFrame
    column: str
    months: list[date]

    def place_of(self, month: str) -> str:
        """Return SQL for a month's 0-based array position, or -1 if the month is not covered."""
        return f"(int(array_position({literal(self.months)}, {month})) - 1)"

    def value_at(self, position: str) -> str:
        """Return SQL for the value at ``position``, or null if out of bounds or not finite."""
        return finite_or_null(f"get({self.column}, {position})")

    def histories(self) -> DataFrame:
        """Return each ZIP's history, with non-finite values replaced by null."""
        values = f"transform({self.column}, value -> {finite_or_null('value')})"
        return histories_from_arrays(
            self.rows, {"month": literal(self.months), self.column: values}
        )


def pack_index(wide_df: DataFrame, column: str) -> PackedIndex:
    """Pack the month columns into an array, keeping the highest ``region_id`` row per ZIP."""
    matches = filter(None, map(MONTH_COLUMN_PATTERN.fullmatch, wide_df.columns))
    month_columns = sorted(
        (month_end(int(match[1]), int(match[2])), match[0]) for match in matches
    )
    months = [month for month, _ in month_columns]
    if not months or len(set(months)) < len(months):
        raise DataError(
            f"the table of {column} needs exactly one column for each of its months"
        )
    series_expr = f"array({', '.join(quoted(name) for _, name in month_columns)})"
    packed_df = with_clean_zip(
        project(wide_df, "region_id", "region_name", **{column: series_expr}),
        "region_name",
    )
    deduped_df = latest_per_key(
        packed_df.drop("region_name"), ["zip"], ["region_id"]
    ).drop("region_id")
    # Hint a sort-merge join: Spark estimates an array's size as one element and would otherwise
    # broadcast a table a hundred times too large.
    return PackedIndex(deduped_df.hint("merge"), column, months)


def combine_indexes(left: PackedIndex, right: PackedIndex) -> DataFrame:
    """Full outer join two indexes into one row per ZIP and month, with a value column for each."""
    all_months = sorted({*left.months, *right.months})

    def build_position_expr(index: PackedIndex) -> str:
        position_by_month = {
            month: position for position, month in enumerate(index.months)
        }
        return f"{literal([position_by_month.get(month, -1) for month in all_months])}[step]"

    joined_df = left.rows.join(right.rows, "zip", "full")
    exploded_df = joined_df.selectExpr(
        "*", f"posexplode({literal(all_months)}) AS (step, month)"
    )
    in_either_index = " OR ".join(
        f"({index.column} IS NOT NULL AND {build_position_expr(index)} >= 0)"
        for index in (left, right)
    )
    value_exprs = {
        index.column: index.value_at(build_position_expr(index))
        for index in (left, right)
    }
    return project(exploded_df.filter(in_either_index), "zip", "month", **value_exprs)
