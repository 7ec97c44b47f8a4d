-- Inventory growth under the three gap rules.
-- needs: market_monthly
WITH series AS (
    SELECT
        zip, month, inventory,
        last_value(inventory IGNORE NULLS) OVER (PARTITION BY zip ORDER BY month) AS padded
    FROM market_monthly
)
SELECT
    s.zip, s.month, s.inventory,
    100 * (s.inventory / nullif(lag(s.inventory, 1) OVER w, 0) - 1) AS mom_rows,
    100 * (s.padded / nullif(lag(s.padded, 1) OVER w, 0) - 1) AS mom_padded,
    100 * (s.inventory / nullif(m.inventory, 0) - 1) AS mom_calendar,
    100 * (s.inventory / nullif(lag(s.inventory, 12) OVER w, 0) - 1) AS yoy_rows,
    100 * (s.padded / nullif(lag(s.padded, 12) OVER w, 0) - 1) AS yoy_padded,
    100 * (s.inventory / nullif(y.inventory, 0) - 1) AS yoy_calendar
FROM series AS s
LEFT JOIN series AS m ON m.zip = s.zip AND m.month = last_day(s.month - INTERVAL 1 MONTH)
LEFT JOIN series AS y ON y.zip = s.zip AND y.month = last_day(s.month - INTERVAL 12 MONTH)
WINDOW w AS (PARTITION BY s.zip ORDER BY s.month)
