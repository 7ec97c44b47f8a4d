-- The median ZIP in each month.
-- needs: feature_build
SELECT month, count(*) AS n_zips, median(COLUMNS([
    'home_value_index', 'median_sale_price', 'inventory', 'median_days_on_market',
    'mortgage_rate_30yr', 'pct_sold_above_list', 'home_value_accel', 'sale_price_accel',
    'home_value_vs_baseline', 'inventory_vs_baseline', 'price_to_income_ratio',
    'pct_above_list_3m_avg']))
FROM feature_build
GROUP BY month
