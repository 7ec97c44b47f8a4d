-- Each modelled ZIP's means and trends.
-- needs: modeling_set
SELECT
    zip,
    count(*) AS n_months,
    avg(COLUMNS([
        'home_value_index', 'home_value_yoy_pct', 'home_value_mom_12m_avg', 'home_value_accel',
        'pct_sold_above_list', 'avg_sale_to_list_ratio', 'pct_off_market_in_2wks',
        'median_days_on_market', 'inventory', 'inventory_mom_pct', 'inventory_accel',
        'price_to_income_ratio', 'median_household_income', 'owner_occupancy_rate',
        'home_value_vs_baseline', 'sale_price_vs_baseline'])) AS "\0_mean",
    nullif(regr_slope(COLUMNS([
        'home_value_yoy_pct', 'home_value_accel', 'pct_sold_above_list', 'inventory_mom_pct',
        'home_value_vs_baseline', 'sale_price_vs_baseline']), step), 'NaN') AS "\0_slope"
FROM (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY month) AS step FROM modeling_set)
GROUP BY zip
