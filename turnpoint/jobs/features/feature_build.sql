-- The research features. A filled column is either whole or null in a ZIP, so a window is full
-- as soon as it has all its rows.
-- needs: panel_impute
WITH numbered AS (
    SELECT
        * EXCLUDE (
            year, median_list_price_per_sqft, pending_sales, mortgage_rate_15yr,
            mortgage_rate_5_1_arm, annual_payroll, q1_payroll, wages_and_salaries,
            ordinary_dividends),
        CASE WHEN row_number() OVER w >= 3 THEN 1 END AS full_3,
        CASE WHEN row_number() OVER w >= 12 THEN 1 END AS full_12
    FROM panel_impute
    WINDOW w AS (PARTITION BY zip ORDER BY month)
), windowed AS (
    SELECT
        * EXCLUDE (full_3, full_12),
        full_3 * avg(home_value_mom_pct) OVER w3 AS home_value_mom_3m_avg,
        full_3 * avg(sale_price_mom_pct) OVER w3 AS sale_price_mom_3m_avg,
        full_3 * avg(inventory_mom_pct) OVER w3 AS inventory_mom_3m_avg,
        full_3 * avg(pct_sold_above_list) OVER w3 AS pct_above_list_3m_avg,
        full_3 * avg(avg_sale_to_list_ratio) OVER w3 AS sale_to_list_3m_avg,
        full_3 * avg(pct_off_market_in_2wks) OVER w3 AS off_market_2wk_3m_avg,
        full_12 * avg(home_value_mom_pct) OVER w12 AS home_value_mom_12m_avg,
        full_12 * avg(sale_price_mom_pct) OVER w12 AS sale_price_mom_12m_avg,
        full_12 * avg(inventory_mom_pct) OVER w12 AS inventory_mom_12m_avg,
        full_3 * stddev_samp(home_value_mom_pct) OVER w3 AS home_value_mom_3m_std,
        full_3 * stddev_samp(sale_price_mom_pct) OVER w3 AS sale_price_mom_3m_std,
        home_value_mom_3m_avg - home_value_mom_12m_avg AS home_value_accel,
        sale_price_mom_3m_avg - sale_price_mom_12m_avg AS sale_price_accel,
        inventory_mom_3m_avg - inventory_mom_12m_avg AS inventory_accel,
        home_value_index / nullif(median_household_income, 0) AS price_to_income_ratio,
        12 * median_gross_rent / nullif(median_household_income, 0) AS rent_to_income_ratio,
        home_value_index / nullif(12 * median_gross_rent, 0) AS price_to_rent_ratio,
        full_12 * home_value_index / nullif(avg(home_value_index) OVER w12, 0) - 1
            AS home_value_vs_baseline,
        full_12 * median_sale_price / nullif(avg(median_sale_price) OVER w12, 0) - 1
            AS sale_price_vs_baseline,
        full_12 * inventory / nullif(avg(inventory) OVER w12, 0) - 1 AS inventory_vs_baseline,
        full_12 * median_days_on_market / nullif(avg(median_days_on_market) OVER w12, 0) - 1
            AS dom_vs_baseline
    FROM numbered
    WINDOW
        w3 AS (PARTITION BY zip ORDER BY month ROWS 2 PRECEDING),
        w12 AS (PARTITION BY zip ORDER BY month ROWS 11 PRECEDING)
), lagged AS (
    SELECT
        zip, month, home_value_mom_pct, sale_price_mom_pct, inventory_mom_pct, pct_sold_above_list,
        avg_sale_to_list_ratio, home_value_vs_baseline, sale_price_vs_baseline,
        inventory_vs_baseline
    FROM windowed
), lags AS (
    SELECT
        zip, month,
        lag(COLUMNS('.*_.*'), 3) OVER w AS "\0_lag3",
        lag(COLUMNS('.*_.*'), 6) OVER w AS "\0_lag6"
    FROM lagged
    WINDOW w AS (PARTITION BY zip ORDER BY month)
)
SELECT * FROM windowed JOIN lags USING (zip, month)
