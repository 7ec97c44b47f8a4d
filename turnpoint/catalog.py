"""Registry of jobs by name, and the DuckDB reference queries that define their results."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame

from turnpoint.jobs.dashboard import details, overview
from turnpoint.jobs.evaluation import backtests, forecasts
from turnpoint.jobs.features import derivation, exploration
from turnpoint.jobs.ingest import annual, feeds, lookups
from turnpoint.jobs.labels import checks, definition
from turnpoint.jobs.models import (
    comparison,
    diagnostics,
    importance,
    preparation,
    production,
    versions,
)
from turnpoint.jobs.panel import refresh, stages
from turnpoint.jobs.quality import coverage, inputs
from turnpoint.jobs.segments import archetypes, maintenance, review
from turnpoint.streaming import features as feature_updates
from turnpoint.streaming import feeds as feed_streams

AREAS = {
    "ingest": (lookups, feeds, annual),
    "panel": (stages, refresh),
    "quality": (inputs, coverage),
    "features": (derivation, exploration),
    "labels": (definition, checks),
    "segments": (archetypes, review, maintenance),
    "models": (preparation, comparison, diagnostics, importance, versions, production),
    "evaluation": (forecasts, backtests),
    "dashboard": (overview, details),
    "streaming": (feed_streams, feature_updates),
}

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def get_jobs(area: str | None = None) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in one area, or in all areas by default, keyed by name."""
    modules = [
        module for name in AREAS if area in (None, name) for module in AREAS[name]
    ]
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    return list(filter(has_sql, get_jobs()))


def has_sql(name: str) -> bool:
    """Return whether the package contains a SQL file with this name."""
    return name in _find_sql_files()


def read_sql_statement(name: str) -> str:
    """Read a single query, which references the input tables and its `get_sql_dependencies`."""
    return _find_sql_files()[name].read_text(encoding="utf-8").strip()


def get_sql_dependencies(name: str) -> list[str]:
    """Return the upstream queries declared in a query's ``-- needs:`` header."""
    return [
        dep
        for line in _DEPENDENCY_PATTERN.findall(read_sql_statement(name))
        for dep in line.split(", ")
    ]


def build_standalone_sql(name: str) -> str:
    """Inline a query's transitive dependencies as CTEs, so it reads only the input tables."""
    graph, pending = {}, [name]
    while pending:
        query_name = pending.pop()
        graph[query_name] = get_sql_dependencies(query_name)
        pending += [dep for dep in graph[query_name] if dep not in graph]
    ordered_names = TopologicalSorter(graph).static_order()
    ctes = ",\n".join(
        f"{query_name} AS MATERIALIZED (\n{read_sql_statement(query_name)}\n)"
        for query_name in ordered_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
