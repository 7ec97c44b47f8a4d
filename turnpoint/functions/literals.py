"""Render Python values as Spark SQL literals and column names as quoted identifiers."""

from __future__ import annotations

import math
from datetime import date, datetime


def quoted(column: str) -> str:
    """Backtick-quote a column name that may contain spaces, dashes or dots."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a scalar or an array of scalars as a SQL literal. Floats keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"cannot write a {type(value).__name__} as SQL")


def named_struct(**fields: str) -> str:
    """Build a struct from the given field expressions."""
    return (
        f"struct({', '.join(f'{value} AS {field}' for field, value in fields.items())})"
    )


def let(body: str, **bindings: str) -> str:
    """Evaluate each binding once, in order, and expose it by name to later ones and ``body``."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def without_codegen(value: str) -> str:
    """Wrap an expression so that its entire projection is excluded from whole-stage codegen.

    Whole-stage codegen makes a wide projection too large to JIT-compile. With a lambda present,
    Spark splits it into small methods. The wrapped expression is interpreted, so keep it cheap.
    """
    return let("unfused", unfused=value)
