-- The production features, by rows of each feed and then of the months that both have.
-- needs: index_cells, market_monthly
WITH home AS (
    SELECT
        zip, month, amount AS home_value,
        100 * (amount / nullif(lag(amount, 1) OVER w, 0) - 1) AS home_value_mom_pct,
        100 * (amount / nullif(lag(amount, 12) OVER w, 0) - 1) AS home_value_yoy_pct
    FROM index_cells
    WHERE kind = 'home'
    WINDOW w AS (PARTITION BY zip ORDER BY month)
), market AS (
    SELECT
        *,
        100 * (inventory / nullif(lag(inventory, 1) OVER w, 0) - 1) AS inventory_mom_pct,
        100 * (inventory / nullif(lag(inventory, 12) OVER w, 0) - 1) AS inventory_yoy_pct
    FROM market_monthly
    WINDOW w AS (PARTITION BY zip ORDER BY month)
), windowed AS (
    SELECT
        *,
        CASE WHEN count(home_value_mom_pct) OVER w3 = 3
            THEN avg(home_value_mom_pct) OVER w3 END AS home_value_mom_3m_avg,
        CASE WHEN count(home_value_mom_pct) OVER w12 = 12
            THEN avg(home_value_mom_pct) OVER w12 END AS home_value_mom_12m_avg,
        CASE WHEN count(inventory_mom_pct) OVER w12 = 12
            THEN avg(inventory_mom_pct) OVER w12 END AS inventory_mom_12m_avg,
        CASE WHEN count(home_value) OVER w12 = 12
            THEN home_value / nullif(avg(home_value) OVER w12, 0) - 1 END AS home_value_vs_baseline,
        CASE WHEN count(median_days_on_market) OVER w12 = 12
            THEN median_days_on_market / nullif(avg(median_days_on_market) OVER w12, 0) - 1
            END AS dom_vs_baseline
    FROM home JOIN market USING (zip, month)
    WINDOW
        w3 AS (PARTITION BY zip ORDER BY month ROWS 2 PRECEDING),
        w12 AS (PARTITION BY zip ORDER BY month ROWS 11 PRECEDING)
)
SELECT
    zip, month, homes_sold, new_listings, inventory, median_days_on_market, pct_off_market_in_2wks,
    home_value_mom_pct, home_value_yoy_pct, inventory_yoy_pct, home_value_mom_3m_avg,
    home_value_mom_12m_avg, inventory_mom_12m_avg,
    home_value_mom_3m_avg - home_value_mom_12m_avg AS home_value_accel,
    home_value_vs_baseline, dom_vs_baseline,
    lag(home_value_mom_pct, 6) OVER w AS home_value_mom_pct_lag6,
    lag(pct_sold_above_list, 6) OVER w AS pct_sold_above_list_lag6,
    lag(avg_sale_to_list_ratio, 6) OVER w AS avg_sale_to_list_ratio_lag6,
    lag(home_value_vs_baseline, 6) OVER w AS home_value_vs_baseline_lag6
FROM windowed
WINDOW w AS (PARTITION BY zip ORDER BY month)
