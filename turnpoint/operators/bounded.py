"""Transfer small results between Spark and the Python driver, with size limits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnpoint.errors import DataError
from turnpoint.storage import materialize

MAX_SUMMARY_ROWS = 100_000


def summary_rows(
    summary: DataFrame, limit: int = MAX_SUMMARY_ROWS
) -> list[dict[str, Any]]:
    """Collect all rows of a summary as dictionaries; raise `DataError` above ``limit`` rows."""
    rows = summary.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataError(f"a summary of {summary.columns} has more than {limit} rows")
    return [row.asDict(recursive=True) for row in rows]


def collect_aggregates(rows: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Compute named SQL aggregates over all rows and return them as a dictionary."""
    (row,) = rows.selectExpr(
        *(f"{sql} AS {name}" for name, sql in aggregates.items())
    ).collect()
    return row.asDict(recursive=True)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_summary(summary: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> DataFrame:
    """Eagerly compute a summary so it can be joined back to its source rows.

    Summaries of up to ``limit`` rows are broadcast; larger ones are stored for a shuffle join.
    """
    head = summary.limit(limit + 1).toArrow()
    if head.num_rows > limit:
        return materialize(summary)
    return broadcast(summary.sparkSession.createDataFrame(head, summary.schema))
