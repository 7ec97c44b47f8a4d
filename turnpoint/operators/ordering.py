"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned into ordered slices. Each slice is numbered or summed independently and
then offset by the total of the preceding slices, which requires only one value per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, spark_partition_id

from turnpoint.functions.literals import literal
from turnpoint.operators.bounded import materialize_summary, summary_rows
from turnpoint.operators.frames import derive, summarize
from turnpoint.storage import checkpoint

# The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
_ROW_IN_PARTITION = f"(monotonically_increasing_id() & {(1 << 33) - 1}L)"


def with_range_slices(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows roughly evenly and add the ordered partition ID as ``slice``."""
    return rows.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must not produce ties."""
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = checkpoint(
        derive(ordered, slice="spark_partition_id()", **{name: _ROW_IN_PARTITION})
    )
    offset = _slice_offsets(sliced, {name: "1"})[name]
    return derive(sliced, **{name: f"{offset} + {name} + 1"}).drop("slice")


def with_group_row_number(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within groups of any size. Group keys must not be null."""
    numbered = with_row_number(rows, [*by, *order_by], name)
    group_offsets = materialize_summary(
        summarize(numbered, by, rows_before=f"min({name}) - 1")
    )
    joined = numbered.join(group_offsets, list(by))
    return derive(joined, **{name: f"{name} - rows_before"}).drop("rows_before")


def with_running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], **counts: str
) -> DataFrame:
    """Add a running total, including the current row, for each named integer expression."""
    sliced = checkpoint(with_range_slices(rows, order_by))
    offsets = _slice_offsets(sliced, counts)
    slice_window = Window.partitionBy("slice").orderBy(*order_by)
    totals = {
        name: F.sum(expr(count)).over(slice_window) + expr(offsets[name])
        for name, count in counts.items()
    }
    return sliced.withColumns(totals).drop("slice")


def top_rows(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its own top ``n``."""
    top_n = rows.orderBy(*order_by).limit(n)
    return top_n.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def _slice_offsets(sliced: DataFrame, counts: dict[str, str]) -> dict[str, str]:
    """Return a SQL expression for each count's total over all preceding slices."""
    sums = {name: f"coalesce(sum({count}), 0)" for name, count in counts.items()}
    totals = {
        row["slice"]: row for row in summary_rows(summarize(sliced, ["slice"], **sums))
    }
    offsets = {}
    for name in counts:
        sizes = (
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        )
        offsets[name] = f"bigint({literal(list(accumulate(sizes, initial=0)))}[slice])"
    return offsets
