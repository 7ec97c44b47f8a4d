"""Feature engineering on the imputed panel. No feature looks ahead to future months."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnpoint.columns import ANNUAL_MEASURES, KEY, MORTGAGE_MEASURES, exclude_columns
from turnpoint.functions import series
from turnpoint.functions.arithmetic import growth, ratio
from turnpoint.operators.frames import derive, project
from turnpoint.plans.screening import MODELLED_MEASURES

SHORT_WINDOW = 3
LONG_WINDOW = 12

# Measures highly correlated with a retained measure, in both levels and monthly changes.
REDUNDANT_MEASURES = (
    "median_list_price_per_sqft",
    "pending_sales",
    "mortgage_rate_15yr",
    "mortgage_rate_5_1_arm",
    "annual_payroll",
    "q1_payroll",
    "wages_and_salaries",
    "ordinary_dividends",
)
BASE_FEATURES = exclude_columns(MODELLED_MEASURES, REDUNDANT_MEASURES)

# Derived features by family, each mapped to its inputs or SQL expression.
_MOMENTUM = ("home_value", "sale_price", "inventory")
ROLLING_MEANS = {
    **{
        f"{signal}_mom_3m_avg": (f"{signal}_mom_pct", SHORT_WINDOW)
        for signal in _MOMENTUM
    },
    "pct_above_list_3m_avg": ("pct_sold_above_list", SHORT_WINDOW),
    "sale_to_list_3m_avg": ("avg_sale_to_list_ratio", SHORT_WINDOW),
    "off_market_2wk_3m_avg": ("pct_off_market_in_2wks", SHORT_WINDOW),
    **{
        f"{signal}_mom_12m_avg": (f"{signal}_mom_pct", LONG_WINDOW)
        for signal in _MOMENTUM
    },
}
VOLATILITIES = {
    f"{signal}_mom_3m_std": f"{signal}_mom_pct"
    for signal in ("home_value", "sale_price")
}
ACCELERATIONS = {f"{s}_accel": f"{s}_mom_3m_avg - {s}_mom_12m_avg" for s in _MOMENTUM}
AFFORDABILITY = {
    "price_to_income_ratio": ratio("home_value_index", "median_household_income"),
    "rent_to_income_ratio": ratio("12 * median_gross_rent", "median_household_income"),
    "price_to_rent_ratio": ratio("home_value_index", "12 * median_gross_rent"),
}
BASELINE_DEVIATIONS = {
    "home_value_vs_baseline": "home_value_index",
    "sale_price_vs_baseline": "median_sale_price",
    "inventory_vs_baseline": "inventory",
    "dom_vs_baseline": "median_days_on_market",
}
_LAGGED = (
    *(f"{signal}_mom_pct" for signal in _MOMENTUM),
    "pct_sold_above_list",
    "avg_sale_to_list_ratio",
    *(f"{signal}_vs_baseline" for signal in _MOMENTUM),
)
LAGS = {
    f"{column}_lag{months}": (column, months) for column in _LAGGED for months in (3, 6)
}
ANNUAL_GROWTH = {
    f"{column}_yoy_pct": column
    for column in (
        "business_establishments",
        "total_employment",
        "median_household_income",
        "median_gross_rent",
    )
}

DERIVED_FEATURES = (
    *ROLLING_MEANS,
    *VOLATILITIES,
    *ACCELERATIONS,
    *AFFORDABILITY,
    *BASELINE_DEVIATIONS,
    *LAGS,
)
PANEL_FEATURES = BASE_FEATURES + DERIVED_FEATURES
MODELING_FEATURES = (*PANEL_FEATURES, *ANNUAL_GROWTH)

NATIONAL_FEATURES = tuple(
    column for column in BASE_FEATURES if column in MORTGAGE_MEASURES
)
ANNUAL_FEATURES = (
    *(column for column in BASE_FEATURES if column in ANNUAL_MEASURES),
    *AFFORDABILITY,
    *ANNUAL_GROWTH,
)
MONTHLY_FEATURES = exclude_columns(
    MODELING_FEATURES, NATIONAL_FEATURES + ANNUAL_FEATURES
)


def with_derived_features(rows: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Add the derived features listed in ``features``, which must include their dependencies."""

    def filter_requested(definitions: dict[str, str]) -> dict[str, str]:
        return {name: sql for name, sql in definitions.items() if name in features}

    from_measures = {
        **{
            name: series.rolling_mean(*window) for name, window in ROLLING_MEANS.items()
        },
        **{
            name: series.rolling_std(c, SHORT_WINDOW)
            for name, c in VOLATILITIES.items()
        },
        **{
            name: growth(c, series.rolling_mean(c, LONG_WINDOW))
            for name, c in BASELINE_DEVIATIONS.items()
        },
        **AFFORDABILITY,
    }
    from_features = ACCELERATIONS | {
        name: series.lag(*lag) for name, lag in LAGS.items()
    }
    return derive(
        derive(rows, **filter_requested(from_measures)),
        **filter_requested(from_features),
    )


def build_features(imputed: DataFrame) -> DataFrame:
    """Return the base measures plus momentum, volatility, affordability, baselines and lags."""
    return project(
        with_derived_features(imputed, DERIVED_FEATURES), *KEY, *PANEL_FEATURES
    )


def with_annual_growth(features: DataFrame) -> DataFrame:
    """Add year-over-year growth in business establishments, employment, income and rent."""
    return derive(
        features,
        **{name: growth(c, series.lag(c, 12)) for name, c in ANNUAL_GROWTH.items()},
    )


def warmup_months(feature: str) -> int:
    """Return the number of leading months per ZIP with too little history to compute a feature."""
    if feature in LAGS:
        source_feature, months = LAGS[feature]
        return warmup_months(source_feature) + months
    if feature in ROLLING_MEANS:
        return ROLLING_MEANS[feature][1] - 1
    if feature in VOLATILITIES:
        return SHORT_WINDOW - 1
    return (
        LONG_WINDOW - 1
        if feature in ACCELERATIONS or feature in BASELINE_DEVIATIONS
        else 0
    )
