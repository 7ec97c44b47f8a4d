-- The signals' change across each month, on the raw feeds.
-- needs: index_cells, market_monthly
WITH price AS (
    SELECT zip, month, 100 * (padded / nullif(lag(padded, 12) OVER w, 0) - 1) AS signal_price
    FROM (
        SELECT *, last_value(amount IGNORE NULLS) OVER (PARTITION BY zip ORDER BY month) AS padded
        FROM index_cells
        WHERE kind = 'home')
    WINDOW w AS (PARTITION BY zip ORDER BY month)
    QUALIFY signal_price IS NOT NULL
), market AS (
    SELECT
        zip, month,
        100 * (padded / nullif(lag(padded) OVER w, 0) - 1) AS signal_inventory,
        pct_sold_above_list AS signal_competitiveness
    FROM (
        SELECT
            *, last_value(inventory IGNORE NULLS) OVER (PARTITION BY zip ORDER BY month) AS padded
        FROM market_monthly)
    WINDOW w AS (PARTITION BY zip ORDER BY month)
    QUALIFY signal_competitiveness IS NOT NULL
)
SELECT zip, month, CASE
    WHEN count(COLUMNS('signal_(.*)')) OVER ahead >= 11
        AND count(COLUMNS('signal_(.*)')) OVER behind >= 11
    THEN avg(COLUMNS('signal_(.*)')) OVER ahead - avg(COLUMNS('signal_(.*)')) OVER behind
    END AS "delta_\1"
FROM price FULL JOIN market USING (zip, month)
WINDOW
    ahead AS (PARTITION BY zip ORDER BY month ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING),
    behind AS (PARTITION BY zip ORDER BY month ROWS 11 PRECEDING)
