-- All sources on the ZIP-by-month grid, with growth rates.
-- needs: zip_universe_load, price_index_long, market_monthly, mortgage_monthly
-- needs: census_households_load, census_business_load, tax_totals
WITH span AS (
    SELECT generate_series(
        date_trunc('month', min(month)), date_trunc('month', max(month)), INTERVAL 1 MONTH) AS days
    FROM (SELECT zip, month FROM price_index_long UNION ALL SELECT zip, month FROM market_monthly)
    SEMI JOIN zip_universe_load USING (zip)
), grid AS (
    SELECT zip, last_day(day) AS month, year(day)::INT AS year
    FROM (SELECT zip, unnest((SELECT days FROM span)) AS day FROM zip_universe_load)
), levels AS (
    SELECT
        * EXCLUDE (n_rows),
        last_value(home_value_index IGNORE NULLS) OVER w AS home,
        last_value(rent_value_index IGNORE NULLS) OVER w AS rent,
        last_value(median_sale_price IGNORE NULLS) OVER w AS sale,
        last_value(inventory IGNORE NULLS) OVER w AS stock,
        last_value(months_of_supply IGNORE NULLS) OVER w AS supply
    FROM grid
    LEFT JOIN price_index_long USING (zip, month)
    LEFT JOIN market_monthly USING (zip, month)
    LEFT JOIN mortgage_monthly USING (month)
    LEFT JOIN census_households_load USING (zip, year)
    LEFT JOIN census_business_load USING (zip, year)
    LEFT JOIN tax_totals USING (zip, year)
    WINDOW w AS (PARTITION BY zip ORDER BY month)
)
SELECT
    * EXCLUDE (home, rent, sale, stock, supply),
    rent_value_index / nullif(home_value_index, 0) AS rent_to_value_ratio,
    home / nullif(lag(home, 1) OVER w, 0) - 1 AS home_value_mom_pct,
    home / nullif(lag(home, 12) OVER w, 0) - 1 AS home_value_yoy_pct,
    rent / nullif(lag(rent, 1) OVER w, 0) - 1 AS rent_mom_pct,
    rent / nullif(lag(rent, 12) OVER w, 0) - 1 AS rent_yoy_pct,
    sale / nullif(lag(sale, 1) OVER w, 0) - 1 AS sale_price_mom_pct,
    sale / nullif(lag(sale, 12) OVER w, 0) - 1 AS sale_price_yoy_pct,
    stock / nullif(lag(stock, 1) OVER w, 0) - 1 AS inventory_mom_pct,
    stock / nullif(lag(stock, 12) OVER w, 0) - 1 AS inventory_yoy_pct,
    supply / nullif(lag(supply, 1) OVER w, 0) - 1 AS months_of_supply_mom_pct,
    supply / nullif(lag(supply, 12) OVER w, 0) - 1 AS months_of_supply_yoy_pct
FROM levels
WINDOW w AS (PARTITION BY zip ORDER BY month)
