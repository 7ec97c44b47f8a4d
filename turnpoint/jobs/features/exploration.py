"""Exploratory analysis of measures and features: redundancy, distributions and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import ANNUAL_MEASURES, MORTGAGE_MEASURES
from turnpoint.functions import series
from turnpoint.functions.aggregates import sample_skewness
from turnpoint.functions.literals import literal
from turnpoint.operators.correlation import column_pairs, correlate
from turnpoint.operators.frames import derive, project, stack, summarize
from turnpoint.operators.profiling import clipped_histogram, describe
from turnpoint.operators.quantiles import exact_quantiles
from turnpoint.plans.features import PANEL_FEATURES
from turnpoint.plans.screening import COVERAGE_COLUMNS, MODELLED_MEASURES
from turnpoint.plans.study import Source, Study
from turnpoint.storage import materialize

__all__ = [
    "level_correlations",
    "differenced_correlations",
    "annual_correlations",
    "measure_skewness",
    "feature_profile",
    "clipped_histograms",
    "monthly_medians",
]

HIGH_CORRELATION = 0.85
MONTHLY_LEVELS = ("home_value_index", *COVERAGE_COLUMNS, *MORTGAGE_MEASURES)
HISTOGRAM_FEATURES = (
    "home_value_mom_3m_avg",
    "sale_price_mom_3m_avg",
    "home_value_accel",
    "sale_price_accel",
    "home_value_vs_baseline",
    "inventory_vs_baseline",
    "price_to_income_ratio",
    "rent_to_income_ratio",
)
TREND_FEATURES = (
    "home_value_index",
    "median_sale_price",
    "inventory",
    "median_days_on_market",
    "mortgage_rate_30yr",
    "pct_sold_above_list",
    "home_value_accel",
    "sale_price_accel",
    "home_value_vs_baseline",
    "inventory_vs_baseline",
    "price_to_income_ratio",
    "pct_above_list_3m_avg",
)


def level_correlations(
    spark: SparkSession, source: Source, *, high: float = HIGH_CORRELATION
) -> DataFrame:
    """Correlate all pairs of panel measures across all ZIPs and months to detect redundancy."""
    return _flag_correlated_pairs(
        Study.of(spark, source).imputed_panel, MODELLED_MEASURES, high
    )


def annual_correlations(
    spark: SparkSession, source: Source, *, high: float = HIGH_CORRELATION
) -> DataFrame:
    """Correlate the census and tax measures at their ZIP-year grain, without imputation."""
    annual_df = Study.of(spark, source).filtered_panel.selectExpr(
        "zip", "year", *ANNUAL_MEASURES
    )
    return _flag_correlated_pairs(annual_df.distinct(), ANNUAL_MEASURES, high)


def differenced_correlations(
    spark: SparkSession, source: Source, *, at_least: float = 0.70
) -> DataFrame:
    """Compare level and first-difference correlations for strongly correlated pairs.

    Differencing distinguishes co-movement from correlation caused by a shared trend.
    """
    diff_exprs = {
        f"{level}_change": series.difference(level) for level in MONTHLY_LEVELS
    }
    df = project(
        Study.of(spark, source).imputed(MONTHLY_LEVELS), *MONTHLY_LEVELS, **diff_exprs
    )
    level_pairs = column_pairs(MONTHLY_LEVELS)
    diff_pairs = [
        (f"{first}_change", f"{second}_change") for first, second in level_pairs
    ]
    correlations = derive(
        correlate(df, level_pairs + diff_pairs),
        feature_1="regexp_replace(first, '_change$', '')",
        feature_2="regexp_replace(second, '_change$', '')",
    )
    pairs = summarize(
        correlations,
        ["feature_1", "feature_2"],
        r_level="max(IF(first = feature_1, correlation, NULL))",
        r_diff="max(IF(first != feature_1, correlation, NULL))",
    )
    correlated_pairs = pairs.filter(f"abs(r_level) >= {literal(at_least)}")
    return derive(correlated_pairs, r_drop="abs(r_level) - abs(r_diff)")


def measure_skewness(spark: SparkSession, source: Source) -> DataFrame:
    """Classify panel measures by skewness to find those needing a transform for linear models."""
    values = stack(
        Study.of(spark, source).imputed_panel, [], MODELLED_MEASURES, "measure"
    )
    stats = summarize(
        values, ["measure"], n="count(value)", skewness=sample_skewness("value")
    )
    degree_expr = """CASE
        WHEN abs(skewness) > 2 THEN 'high'
        WHEN abs(skewness) > 1 THEN 'notable'
        WHEN skewness IS NOT NULL THEN 'slight' END"""
    return derive(stats, degree=degree_expr)


def feature_profile(
    spark: SparkSession, source: Source, *, features: Sequence[str] = PANEL_FEATURES
) -> DataFrame:
    """Profile each feature's distribution: moments, exact quartiles and skewness."""
    return describe(_materialize_features(spark, source, features), features)


def clipped_histograms(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = HISTOGRAM_FEATURES,
    bins: int = 60,
    tail: float = 0.01,
) -> DataFrame:
    """Compute histograms of the main derived features, with the extreme tails clipped."""
    values = stack(_materialize_features(spark, source, features), [], features)
    return clipped_histogram(values, ["feature"], bins, tail)


def monthly_medians(
    spark: SparkSession, source: Source, *, features: Sequence[str] = TREND_FEATURES
) -> DataFrame:
    """Compute exact monthly medians of key features across ZIPs."""
    features_df = _materialize_features(spark, source, ["month", *features])
    medians = exact_quantiles(
        stack(features_df, ["month"], features), ["month", "feature"], {"median": 0.5}
    )
    by_month = medians.groupBy("month").pivot("feature", list(features)).max("median")
    return summarize(features_df, ["month"], n_zips="count(*)").join(
        by_month, "month", "left"
    )


def _materialize_features(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> DataFrame:
    return materialize(project(Study.of(spark, source).features, *columns))


def _flag_correlated_pairs(
    rows: DataFrame, measures: Sequence[str], high: float
) -> DataFrame:
    return project(
        correlate(rows, column_pairs(measures)),
        feature_1="first",
        feature_2="second",
        n_rows="n_rows",
        r_level="correlation",
        high=f"coalesce(abs(correlation) >= {literal(high)}, false)",
    )
