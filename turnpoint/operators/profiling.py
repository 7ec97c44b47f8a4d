"""Column profiling: fill rates, distinct counts, distributions and histograms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from turnpoint.functions.aggregates import sample_skewness, is_non_constant
from turnpoint.functions.arithmetic import clip
from turnpoint.functions.literals import literal, quoted, named_struct
from turnpoint.operators.bounded import create_local_dataframe, materialize_summary
from turnpoint.operators.frames import (
    derive,
    explode_variants,
    project,
    stack,
    summarize,
    union_all,
)
from turnpoint.operators.quantiles import QUARTILES, exact_quantiles

TOTAL = "All"

# About 0.8% error in distinct counts and 0.05% rank error in quartiles.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 2000

# Types comparable without a cast to string, mapped to (type family, conversion function).
_COMPARISON_TYPES = {
    "int": ("whole", "bigint"),
    "bigint": ("whole", "bigint"),
    "date": ("whole", "unix_date"),
    "timestamp": ("whole", "unix_micros"),
    "float": ("fraction", "double"),
    "double": ("fraction", "double"),
}


def missing_counts(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count rows (``n_rows``) and nulls (``n_missing``) per group and column."""
    non_null_counts = (
        f"array({', '.join(f'count({quoted(column)})' for column in columns)})"
    )
    counts = summarize(rows, by, n_rows="count(*)", filled=non_null_counts)
    exploded = counts.selectExpr(
        *by, "n_rows", "posexplode(filled) AS (place, n_filled)"
    )
    return project(
        exploded,
        *by,
        column_name=f"{literal(columns)}[place]",
        n_rows="n_rows",
        n_missing="n_rows - n_filled",
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return the data type, fill rate and exact distinct count of every column."""
    exprs_by_family = defaultdict(dict)
    for column, dtype in rows.dtypes:
        family, cast_fn = _COMPARISON_TYPES.get(dtype, ("text", "string"))
        exprs_by_family[family][column] = f"{cast_fn}({quoted(column)})"
    counts = union_all(_value_counts(rows, exprs) for exprs in exprs_by_family.values())
    column_types = create_local_dataframe(
        rows.sparkSession, rows.dtypes, "column_name STRING, data_type STRING"
    )
    return project(
        column_types.join(counts, "column_name", "left"),
        "column_name",
        "data_type",
        non_null="coalesce(non_null, 0)",
        non_null_share="coalesce(non_null / n_rows, 0D)",
        n_distinct="coalesce(n_distinct, 0)",
    )


def sketch_profile(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count values exactly and estimate distinct counts and quartiles per group and ``measure``."""

    def profile_expr(column: str) -> str:
        hashed = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        probabilities = literal(list(QUARTILES.values()))
        return named_struct(
            n=f"count({column})",
            n_distinct=f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_PRECISION}))",
            quartiles=f"percentile_approx({column}, {probabilities}, {QUANTILE_ACCURACY})",
        )

    wide = summarize(rows, by, **{column: profile_expr(column) for column in columns})
    quartiles = {
        name: f"value.quartiles[{index}]" for index, name in enumerate(QUARTILES)
    }
    long = stack(wide, by, columns, "measure")
    return project(long, *by, "measure", "value.n", "value.n_distinct", **quartiles)


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, moments, range and exact quartiles per ``feature`` in three input scans."""
    values = stack(rows, [], columns)
    moments = summarize(
        values,
        ["feature"],
        n="count(value)",
        mean="avg(value)",
        std=f"IF(count(value) > 1 AND NOT {is_non_constant('value')}, 0D, stddev_samp(value))",
        min_value="min(value)",
        max_value="max(value)",
        skewness=sample_skewness("value"),
    )
    features = create_local_dataframe(rows.sparkSession, zip(columns), "feature STRING")
    return (
        features.join(moments, "feature", "left")
        .join(exact_quantiles(values, ["feature"], QUARTILES), "feature", "left")
        .fillna({"n": 0})
        .selectExpr(
            "feature",
            "n",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
            "skewness",
        )
    )


def clipped_histogram(
    values: DataFrame, by: Sequence[str], bins: int, tail: float
) -> DataFrame:
    """Build an equal-width histogram of ``value`` per group, winsorised by ``tail`` at each end.

    Bins include their lower edge, and the last bin includes both edges. Empty bins are returned.
    """

    def bin_edge_expr(index: str) -> str:
        return f"IF({index} = {bins}, high, low + ({index}) * ((high - low) / {bins}))"

    bounds = materialize_summary(
        exact_quantiles(values, by, {"low": tail, "high": 1 - tail})
    )
    with_bounds = values.filter("value IS NOT NULL").join(bounds, list(by))
    clipped = derive(with_bounds, value=clip("value", "low", "high"))
    approx_binned = derive(
        clipped,
        bin=f"IF(low = high, {bins}, int((value - low) / (high - low) * {bins}))",
    )
    # Rounding can shift a boundary value by one bin, so correct it against the reported edges.
    corrected_bin = f"bin - int(value < {bin_edge_expr('bin')}) + int(value >= {bin_edge_expr('bin + 1')})"
    binned = derive(approx_binned, bin=f"least({corrected_bin}, {bins - 1})")
    counts = summarize(binned, [*by, "bin"], n="count(*)")
    all_bins = derive(bounds, bin=f"explode(sequence(0, {bins - 1}))", n="0L")
    totals = summarize(
        all_bins.unionByName(counts, allowMissingColumns=True),
        [*by, "bin"],
        low="max(low)",
        high="max(high)",
        n="sum(n)",
    )
    return project(
        totals,
        *by,
        "bin",
        bin_low=bin_edge_expr("bin"),
        bin_high=bin_edge_expr("bin + 1"),
        n="n",
    )


def box_statistics(
    values: DataFrame, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per group: count, mean, quartiles, whiskers and outlier count."""
    quartiles = materialize_summary(exact_quantiles(values, by, QUARTILES))
    margin = f"{literal(iqr_multiplier)} * (p75 - p25)"
    is_inlier = f"(value >= p25 - {margin} AND value <= p75 + {margin})"
    return summarize(
        values.join(quartiles, list(by)),
        [*by, *QUARTILES],
        n="count(value)",
        mean="avg(value)",
        whisker_low=f"min(IF({is_inlier}, value, NULL))",
        whisker_high=f"max(IF({is_inlier}, value, NULL))",
        n_outliers=f"count_if(NOT {is_inlier})",
    )


def with_totals(
    rows: DataFrame, dimensions: Sequence[str], total_label: str = TOTAL
) -> DataFrame:
    """Replicate rows for a cube over ``dimensions``, using ``total_label`` for rolled-up values."""
    for dimension in dimensions:
        other_cols = [column for column in rows.columns if column != dimension]
        rows = explode_variants(
            rows,
            other_cols,
            [{dimension: dimension}, {dimension: literal(total_label)}],
        )
    return rows


def _value_counts(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Compute row, non-null and distinct counts for expressions of the same type."""
    exploded = rows.selectExpr(
        f"posexplode(array({', '.join(exprs.values())})) AS (place, value)"
    )
    return summarize(
        summarize(exploded, ["place", "value"], copies="count(*)"),
        ["place"],
        column_name=f"{literal(list(exprs))}[place]",
        n_rows="sum(copies)",
        non_null="sum(IF(value IS NULL, 0, copies))",
        n_distinct="count(value)",
    )
