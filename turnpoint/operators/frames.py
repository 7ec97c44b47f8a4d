"""Projection, aggregation and reshaping helpers that take SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, NumericType

from turnpoint.functions.literals import literal, quoted, named_struct


def project(rows: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the ``kept`` columns followed by the ``derived`` columns."""
    return rows.selectExpr(*kept, *_alias_expressions(derived))


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    if columns.keys().isdisjoint(rows.columns):
        return project(rows, "*", **columns)
    return project(
        rows, **{column: quoted(column) for column in rows.columns} | columns
    )


def derive_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not re-evaluate them.

    Predicate pushdown through a projection copies the expression into the filter, so a string may
    be parsed several times. Spark does not push predicates through the generator used here.
    """
    return rows.selectExpr("*", f"inline(array({named_struct(**columns)}))")


def summarize(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Compute the named aggregates per group. Always returns one row if ``by`` is empty."""
    return rows.groupBy(*by).agg(*map(expr, _alias_expressions(aggregates)))


def numeric_columns(rows: DataFrame) -> tuple[str, ...]:
    """Return the names of the numeric and boolean columns, in schema order."""
    numeric_types = (NumericType, BooleanType)
    return tuple(
        field.name for field in rows.schema if isinstance(field.dataType, numeric_types)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def explode_variants(
    rows: DataFrame, kept: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per variant (a mapping of column names to expressions)."""
    structs = ", ".join(named_struct(**variant) for variant in variants)
    return rows.selectExpr(*kept, f"inline(array({structs}))")


def stack(
    rows: DataFrame,
    kept: Sequence[str],
    columns: Sequence[str],
    name_col: str = "feature",
) -> DataFrame:
    """Unpivot ``columns`` to long format, with names in ``name_col`` and values in ``value``."""
    exploded = rows.selectExpr(
        *kept, f"posexplode(array({', '.join(columns)})) AS (place, value)"
    )
    return project(
        exploded, *kept, **{name_col: f"{literal(columns)}[place]"}, value="value"
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the latest row by ``order_by``. Nulls sort lowest.

    Spark applies the ``row_number`` limit within each input partition before the shuffle, so even
    a heavily skewed key shuffles only one row per partition.
    """
    order_desc = ", ".join(f"{column} DESC" for column in order_by)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_desc})"
    )
    return derive(rows, recency=row_number).filter("recency = 1").drop("recency")


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        sql if sql == quoted(name) else f"{sql} AS {quoted(name)}"
        for name, sql in expressions.items()
    ]
