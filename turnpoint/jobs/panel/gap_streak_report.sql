-- Each ZIP's coverage, longest gaps and verdict. A run is a stretch without a new known value.
-- needs: panel_build
WITH study AS (
    SELECT * FROM panel_build WHERE year BETWEEN 2018 AND 2024
), checks AS (
    SELECT zip, month, unnest([1, 2, 3, 4, 5]) AS place, unnest([
        home_value_index, homes_sold, inventory_mom_pct, inventory_yoy_pct,
        home_value_index + homes_sold + inventory_mom_pct + inventory_yoy_pct]) AS amount
    FROM study
), runs AS (
    SELECT zip, place, (count(*) - count(amount))::INT AS streak
    FROM (SELECT *, count(amount) OVER (PARTITION BY zip, place ORDER BY month) AS run FROM checks)
    GROUP BY zip, place, run
), streaks AS (
    SELECT
        zip,
        max(streak) FILTER (place < 5) AS worst_streak,
        ['home_value_index', 'homes_sold', 'inventory_mom_pct', 'inventory_yoy_pct'][
            first(place ORDER BY streak DESC, place) FILTER (place < 5)] AS worst_column,
        max(streak) FILTER (place = 5) AS any_missing_streak
    FROM runs
    GROUP BY zip
), coverage AS (
    SELECT zip, sum(list_count([
        median_sale_price, median_list_price, median_price_per_sqft, median_list_price_per_sqft,
        homes_sold, pending_sales, new_listings, inventory, median_days_on_market,
        avg_sale_to_list_ratio, pct_sold_above_list, pct_off_market_in_2wks
    ])) / (12 * count(*)) AS market_coverage
    FROM study
    GROUP BY zip
)
SELECT *, CASE
    WHEN market_coverage < 0.8 THEN 'low_coverage'
    WHEN worst_streak >= 3 THEN 'long_gap'
    ELSE 'kept' END AS verdict
FROM coverage JOIN streaks USING (zip)
