"""Data quality checks that fail a job before bad data duplicates or drops rows downstream."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from turnpoint.errors import DataError
from turnpoint.functions.literals import literal
from turnpoint.operators.frames import summarize

MAX_EXAMPLE_ROWS = 5

_USER_EXCEPTION_PATTERN = re.compile(r"\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE")


def match_columns(columns: Iterable[str], expected: Iterable[str]) -> dict[str, str]:
    """Map expected names to their matching columns, ignoring case and surrounding whitespace."""
    column_lookup = {column.strip().lower(): column for column in columns}
    return {
        name: column_lookup[name.lower()]
        for name in expected
        if name.lower() in column_lookup
    }


def require_columns(
    columns: Iterable[str], required: Iterable[str], subject: str
) -> None:
    """Raise a `DataError` listing any missing required columns."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise DataError(f"{subject} lacks required columns: {', '.join(missing)}")


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise a `DataError` with a few example rows if ``invalid_df`` is not empty."""
    examples = [row.asDict() for row in invalid_df.take(MAX_EXAMPLE_ROWS)]
    if examples:
        raise DataError(f"{message}, for example {examples}")


def duplicate_key_stats(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of duplicate key statistics, all zeros for empty input."""
    return summarize(
        summarize(rows, key, copies="count(*)"),
        [],
        n_rows="coalesce(sum(copies), 0)",
        n_keys="count(*)",
        duplicate_rows="coalesce(sum(copies - 1), 0)",
        repeated_keys="count_if(copies > 1)",
        max_rows_per_key="coalesce(max(copies), 0)",
    )


def require_unique(rows: DataFrame, key: Sequence[str], subject: str) -> None:
    """Raise a `DataError` with the number of duplicate rows if ``key`` is not unique."""
    n_duplicates = duplicate_key_stats(rows, key).first().duplicate_rows
    if n_duplicates:
        raise DataError(
            f"{subject} has {n_duplicates} duplicate rows for key ({', '.join(key)})"
        )


def require_unique_key_expr(
    value_expr: str, n_duplicates_expr: str, key: Sequence[str], subject: str
) -> str:
    """Build SQL that fails the query if ``n_duplicates_expr`` > 0, else returns ``value_expr``.

    This validates uniqueness within an existing aggregation on the key; see `data_errors`.
    """
    message = literal(f"{subject} has %d duplicate rows for key ({', '.join(key)})")
    return f"IF({n_duplicates_expr} > 0, raise_error(format_string({message}, {n_duplicates_expr})), {value_expr})"


@contextmanager
def data_errors() -> Iterator[None]:
    """Re-raise ``raise_error`` failures from in-query checks as `DataError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_match = _USER_EXCEPTION_PATTERN.search(str(error))
        if not error_match:
            raise
        raise DataError(error_match[1]) from error
