"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects each group's values in a single task. This module instead counts
values in ordered buckets to find the few that contain the target ranks. Only those buckets are
revisited: they are subdivided until small enough and then counted by distinct value. Every pass is
a scan with map-side aggregation, so the full dataset is never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from turnpoint.functions.parsing import finite_or_null
from turnpoint.operators.bounded import materialize_summary, summary_rows
from turnpoint.operators.frames import derive, project, summarize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MAX_BUCKET_ROWS = 1_000_000

_SPLITS = 4096
# 64 buckets per power of two on each side of zero; log2 of a positive double is never below -1075.
_LOG_BUCKET_EXPR = (
    "IF(value = 0, 0L, bigint(sign(value)) * floor((log2(abs(value)) + 1076) * 64))"
)
_LINEAR_BUCKET_EXPR = (
    f"IF(low = high, 0L, floor((value - low) / (high - low) * {_SPLITS}))"
)


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    value_col: str = "value",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Compute the named, linearly interpolated quantiles for each group that has finite values.

    ``rows`` is read at least twice, so it should be cheap to scan. Group keys must not be null.
    """
    positions = {name: f"((size - 1) * {p!r}D)" for name, p in probabilities.items()}
    ranks = [
        f"{round_fn}({pos})"
        for pos in positions.values()
        for round_fn in ("floor", "ceil")
    ]

    values = project(rows, *by, value=f"double({value_col})").filter(
        f"{finite_or_null('value')} IS NOT NULL"
    )
    values = derive(values, size="bigint(NULL)", skipped="0L", bucket=_LOG_BUCKET_EXPR)
    needs_split = True
    while needs_split:
        target_buckets = materialize_summary(_find_rank_buckets(values, by, ranks))
        needs_split = not target_buckets.filter(
            f"n > {max_bucket_rows} AND low < high"
        ).isEmpty()
        candidates = values.drop("size").join(
            target_buckets, [*by, "skipped", "bucket"]
        )
        bucket_expr = _LINEAR_BUCKET_EXPR if needs_split else "value"
        values = project(
            candidates, *by, "value", "size", skipped="start", bucket=bucket_expr
        )

    def interpolate(pos: str) -> str:
        lower, upper = (
            f"max(IF({_contains_rank_expr(f'{f}({pos})')}, low, NULL))"
            for f in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({pos} - floor({pos}))"

    final_buckets = _find_rank_buckets(values, by, ranks)
    quantiles = {name: interpolate(pos) for name, pos in positions.items()}
    return summarize(final_buckets, by, **quantiles).dropna(subset=list(positions))


def column_quantiles(
    rows: DataFrame, column: str, *probabilities: float
) -> list[float | None]:
    """Return a column's exact quantiles, or None for each if it has no finite values."""
    named_probabilities = {f"q{index}": p for index, p in enumerate(probabilities)}
    results = summary_rows(exact_quantiles(rows, [], named_probabilities, column))
    return [results[0][name] if results else None for name in named_probabilities]


def _find_rank_buckets(
    values: DataFrame, by: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Return the buckets that contain ``ranks``, each with its starting rank.

    ``skipped`` is the number of values in the group below the parent bucket. ``size`` is the
    group's total value count, computed on the first pass.
    """
    parent_key = [*by, "skipped"]
    buckets = summarize(
        values,
        [*parent_key, "size", "bucket"],
        n="count(*)",
        low="min(value)",
        high="max(value)",
    )
    partition_clause = f"PARTITION BY {', '.join(parent_key)}"
    ranked_buckets = derive(
        buckets,
        start=f"skipped + sum(n) OVER ({partition_clause} ORDER BY bucket) - n",
        size=f"coalesce(size, sum(n) OVER ({partition_clause}))",
    )
    return ranked_buckets.filter(" OR ".join(map(_contains_rank_expr, ranks)))


def _contains_rank_expr(rank: str) -> str:
    return f"({rank} >= start AND {rank} < start + n)"
