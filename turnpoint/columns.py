"""Column groups shared across the pipeline stages."""

KEY = ("zip", "month")
LABELS = ("transition_next_12m", "transition_direction")
CLUSTER_COLUMNS = ("cluster_id", "cluster_name")

# Class values of the two labels, mapped to the class names used in column names.
TRANSITIONS = {0: "other", 1: "heating"}
DIRECTIONS = {-1: "down", 0: "stable", 1: "up"}
DIRECTION_PROBABILITIES = tuple(
    f"prob_{direction}" for direction in DIRECTIONS.values()
)

# Measures by source.
INDEX_MEASURES = ("home_value_index", "rent_value_index")
MARKET_MEASURES = (
    "median_sale_price",
    "median_list_price",
    "median_price_per_sqft",
    "median_list_price_per_sqft",
    "homes_sold",
    "pending_sales",
    "new_listings",
    "inventory",
    "months_of_supply",
    "median_days_on_market",
    "avg_sale_to_list_ratio",
    "pct_sold_above_list",
    "price_drops",
    "pct_off_market_in_2wks",
)
MORTGAGE_MEASURES = (
    "mortgage_rate_30yr",
    "mortgage_rate_15yr",
    "mortgage_rate_5_1_arm",
    "mortgage_arm_spread",
)
HOUSEHOLD_MEASURES = (
    "median_household_income",
    "median_owner_home_value",
    "median_gross_rent",
    "owner_occupancy_rate",
)
BUSINESS_MEASURES = (
    "business_establishments",
    "total_employment",
    "annual_payroll",
    "q1_payroll",
    "avg_pay_per_employee",
)
TAX_MEASURES = (
    "tax_returns_filed",
    "adjusted_gross_income",
    "wages_and_salaries",
    "taxable_interest_income",
    "ordinary_dividends",
)
ANNUAL_MEASURES = HOUSEHOLD_MEASURES + BUSINESS_MEASURES + TAX_MEASURES

# Market measures that the feed rarely populates at the ZIP level.
SPARSE_MEASURES = ("months_of_supply", "price_drops")


def exclude_columns(columns, excluded) -> tuple[str, ...]:
    """Return ``columns`` without those in ``excluded``, preserving order."""
    return tuple(column for column in columns if column not in excluded)
