"""Correlations between columns, using pairwise-complete observations.

MLlib's correlation matrix requires complete rows, and one ``corr`` aggregate per pair costs
hundreds of updates per row. Here a few matrix products reduce each batch of rows to the moments of
every pair, which Spark then merges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnpoint.functions.arithmetic import clip, ratio
from turnpoint.operators.arrays import register_pickle_by_value
from turnpoint.operators.bounded import create_local_dataframe
from turnpoint.operators.frames import derive, project, summarize

# Merge moments in two stages so that no single task processes all batches for a pair.
_MERGE_GROUPS = 64


def column_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Return all unordered pairs of columns, each sorted by name."""
    return list(combinations(sorted(columns), 2))


def correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson ``correlation`` and sample ``covariance`` of each column pair.

    Each output row also has the column names, ``first`` and ``second``, and ``n_rows``.
    The correlation is null for a constant column; both statistics are null for fewer than two rows.
    """
    columns = sorted({column for pair in pairs for column in pair})
    column_indices = np.array(
        [[columns.index(column) for column in pair] for pair in pairs]
    )
    stat_columns = (
        f"{stat}_{side}" for side in "xy" for stat in ("mean", "squares", "low", "high")
    )
    schema = f"pair BIGINT, n BIGINT, {' DOUBLE, '.join(stat_columns)} DOUBLE, products DOUBLE"
    values_df = project(df, **{column: f"double({column})" for column in columns})
    batch_moments_df = values_df.mapInArrow(
        partial(_batch_moments, column_indices), schema
    )
    salted_df = derive(batch_moments_df, part=f"spark_partition_id() % {_MERGE_GROUPS}")
    moments_df = _merge_moments(_merge_moments(salted_df, ["pair", "part"]), ["pair"])

    pairs_df = create_local_dataframe(
        df.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "pair BIGINT, first STRING, second STRING",
    )
    corr_expr = clip(
        ratio("products", "sqrt(squares_x) * sqrt(squares_y)"), "-1D", "1D"
    )
    return project(
        pairs_df.join(moments_df, "pair", "left"),
        "first",
        "second",
        n_rows="coalesce(n, 0)",
        correlation=f"IF(low_x < high_x AND low_y < high_y, {corr_expr}, NULL)",
        covariance=ratio("products", "n - 1"),
    )


def _batch_moments(
    places: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each pair's means, ranges, and centred sums of squares and cross-products per batch.

    ``places`` holds each pair's column indices; pairs with no complete rows are skipped.
    Entry ``[i, j]`` of each matrix describes column i over the rows where i and j are both present.
    """
    for batch in filter(len, batches):
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        means = np.nansum(values, axis=1) / np.maximum(is_valid.sum(axis=1), 1)
        centred = np.where(is_valid, values - means[:, None], 0)
        mask = is_valid.astype(float)
        counts = mask @ mask.T
        sums = centred @ mask.T
        products = centred @ centred.T
        mean_shifts = sums / np.maximum(counts, 1)
        stats = {
            "mean": means[:, None] + mean_shifts,
            "squares": np.maximum(np.square(centred) @ mask.T - sums * mean_shifts, 0),
            "low": _extremes(np.fmin, values, is_valid),
            "high": _extremes(np.fmax, values, is_valid),
        }
        (pair_ids,) = counts[*places.T].nonzero()
        x, y = places[pair_ids].T
        yield pa.record_batch(
            {
                "pair": pair_ids,
                "n": counts[x, y].astype(np.int64),
                **{f"{name}_x": matrix[x, y] for name, matrix in stats.items()},
                **{f"{name}_y": matrix[y, x] for name, matrix in stats.items()},
                "products": products[x, y] - sums[x, y] * mean_shifts[y, x],
            }
        )


def _extremes(ufunc: np.ufunc, values: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
    extremes = np.repeat(
        ufunc.reduce(values, axis=1, keepdims=True), len(values), axis=1
    )
    for col_idx in np.flatnonzero(~is_valid.all(axis=1)):
        extremes[:, col_idx] = ufunc.reduce(
            values, axis=1, where=is_valid[col_idx], initial=np.nan
        )
    return extremes


def _merge_moments(moments_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge partial moments, re-centring on the group mean to avoid catastrophic cancellation."""
    window = f"OVER (PARTITION BY {', '.join(group_columns)})"
    shift_exprs = {
        f"shift_{s}": f"mean_{s} - sum(n * mean_{s}) {window} / sum(n) {window}"
        for s in "xy"
    }
    agg_exprs = {"n": "sum(n)", "products": "sum(products + n * shift_x * shift_y)"}
    for side in "xy":
        agg_exprs[f"mean_{side}"] = f"sum(n * mean_{side}) / sum(n)"
        agg_exprs[f"squares_{side}"] = (
            f"sum(squares_{side} + n * shift_{side} * shift_{side})"
        )
        agg_exprs |= {
            f"low_{side}": f"min(low_{side})",
            f"high_{side}": f"max(high_{side})",
        }
    return summarize(derive(moments_df, **shift_exprs), group_columns, **agg_exprs)


register_pickle_by_value(__name__)
