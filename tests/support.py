"""Test helpers for building input tables, running reference SQL and comparing results."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from turnpoint import catalog
from turnpoint.functions.periods import month_end
from turnpoint.sources import tables

INPUT_TABLES = [
    table for table in vars(tables).values() if isinstance(table, tables.TableSpec)
]


def data_dir(name: str) -> str:
    """Return the path of the named test dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def months(start_month: str, count: int) -> list[date]:
    """Return ``count`` consecutive month-end dates starting at ``start_month`` (YYYY-MM)."""
    year, month = map(int, start_month.split("-"))
    return [
        month_end(year + (month + n - 1) // 12, (month + n - 1) % 12 + 1)
        for n in range(count)
    ]


def write_table(
    input_dir: Path, name: str, rows: Iterable[Mapping[str, Any]], part: str = "part-0"
) -> None:
    """Write a Parquet part file to an input table, filling omitted columns with null."""
    schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{part}.parquet"
    )


def make_feed_row(
    line_id: int, zip_code: str, month: str, **columns: Any
) -> dict[str, Any]:
    """Build an "All Residential" market feed row for ``month`` (YYYY-MM)."""
    return {
        "line_id": line_id,
        "period_begin": f"{month}-01",
        "region_type": "zip code",
        "region_label": f"Zip Code: {zip_code}",
        "property_type": "All Residential",
        **columns,
    }


def make_score_row(
    zip_code: str, month: date, score: float, **columns: Any
) -> dict[str, Any]:
    """Build a score row for the monthly model."""
    return {
        "zip": zip_code,
        "score_month": month,
        "model_name": "monthly",
        "cluster_id": 0,
        "cluster_name": "first",
        "prob_transition": score,
        **columns,
    }


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.selectExpr(*columns or "*").collect()), key=_sort_key)


def column(df: DataFrame, name: str, *order_by: str) -> list[Any]:
    """Collect the values of one column or expression, sorted by ``order_by``."""
    return [row[0] for row in df.orderBy(*order_by).selectExpr(name).collect()]


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(((margins > 0) + (margins == 0) / 2).mean())


class SqlResults:
    """Cached results of running the library's SQL statements in DuckDB on one data directory."""

    def __init__(self, input_dir: str) -> None:
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        self._done: set[str] = set()
        for table in INPUT_TABLES:
            path = Path(input_dir) / f"{table.name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                self._database.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")

    def __getitem__(self, name: str) -> pa.Table:
        self._compute(name)
        return self._database.table(name).to_arrow_table()

    def run(self, statement: str) -> pa.Table:
        """Run an arbitrary SQL statement and return the result as an Arrow table."""
        return self._database.sql(statement).to_arrow_table()

    def _compute(self, name: str) -> None:
        if name not in self._done:
            for dependency in catalog.get_sql_dependencies(name):
                self._compute(dependency)
            self._database.execute(
                f"CREATE TABLE {name} AS {catalog.read_sql_statement(name)}"
            )
            self._done.add(name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows in any order, with 1e-9 absolute or relative float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(zip(*(_column_values(table, name) for name in names)), key=_sort_key)
        for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            mismatches = {
                n: (a, b)
                for n, a, b in zip(names, row, expected_row)
                if not _is_close(a, b)
            }
            assert not mismatches, f"row {row[:3]} differs in {mismatches}"


def _column_values(table: pa.Table, name: str) -> list[Any]:
    values = table[name].to_pylist()
    return (
        [json.dumps(json.loads(text)) for text in values]
        if name == "geometry"
        else values
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def get_oversized_codegen_method_sizes(df) -> list[int]:
    """Return the sizes of whole-stage codegen methods too large for the JVM to JIT-compile."""
    conf = df.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    original_aqe = conf.get(aqe_key)
    conf.set(aqe_key, "false")
    try:
        with redirect_stdout(StringIO()) as plan:
            df.select("*").explain("codegen")
    finally:
        conf.set(aqe_key, original_aqe)
    sizes = list(map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", plan.getvalue())))
    assert sizes
    return [size for size in sizes if not 0 <= size <= 8_000]
