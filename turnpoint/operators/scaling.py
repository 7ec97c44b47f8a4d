"""Standardise columns using statistics fitted on one DataFrame and applied to any other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from turnpoint.functions.aggregates import is_non_constant
from turnpoint.functions.arithmetic import clip
from turnpoint.functions.literals import literal
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import derive, project, stack, summarize
from turnpoint.operators.quantiles import exact_quantiles

WINSOR_TAIL = 0.01


@dataclass(frozen=True)
class Scale:
    """Standardisation parameters for one column, with optional clipping bounds applied first."""

    center: float = 0.0
    spread: float = 1.0
    low: float | None = None
    high: float | None = None

    def clipped(self, value: str) -> str:
        """Return SQL that clips ``value`` to the bounds, if they are set."""
        return (
            value
            if self.low is None
            else clip(value, literal(self.low), literal(self.high))
        )

    def scaled(self, value: str) -> str:
        """Return SQL for the z-score of the clipped ``value``."""
        return f"(({self.clipped(value)} - {literal(self.center)}) / {literal(self.spread)})"


def fit_scales(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    sample: bool = False,
    tail: float | None = None,
) -> dict[str, Scale]:
    """Compute each column's mean and its population or ``sample`` standard deviation.

    If ``tail`` is set, values are first winsorised at the exact ``tail`` and ``1 - tail``
    quantiles. A constant column gets a spread of 1, so its training values scale to exactly 0.
    """
    bounds = dict.fromkeys(columns, Scale())
    if tail is not None:
        tail_quantiles = exact_quantiles(
            stack(rows, [], columns), ["feature"], {"low": tail, "high": 1 - tail}
        )
        bounds |= {
            row.pop("feature"): Scale(**row) for row in summary_rows(tail_quantiles)
        }

    # Unpivot before clipping to keep the generated code small enough for the JVM to compile.
    cast_exprs = ", ".join(f"double({column})" for column in bounds)
    exploded = project(rows, f"posexplode(array({cast_exprs})) AS (place, value)")
    if tail is not None:
        lows_and_highs = zip(*((scale.low, scale.high) for scale in bounds.values()))
        low, high = (f"double({literal(limits)}[place])" for limits in lows_and_highs)
        exploded = derive(exploded, value=clip("value", low, high))
    stddev = "stddev_samp(value)" if sample else "stddev_pop(value)"
    moments = summarize(
        exploded.filter("value IS NOT NULL"),
        ["place"],
        center=f"IF({is_non_constant('value')}, avg(value), min(value))",
        spread=f"IF({is_non_constant('value')} AND {stddev} > 0, {stddev}, 1D)",
    )
    scales, names = dict(bounds), list(bounds)
    for row in summary_rows(moments):
        name = names[row.pop("place")]
        scales[name] = replace(bounds[name], **row)
    return scales


def apply_scales(rows: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace each column in ``scales`` with its standardised values."""
    return derive(
        rows, **{column: scale.scaled(column) for column, scale in scales.items()}
    )
