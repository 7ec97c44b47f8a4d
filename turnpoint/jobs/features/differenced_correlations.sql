-- Strong correlations of monthly levels next to those of their changes.
-- needs: imputed_cells
WITH cells AS (
    SELECT *, amount - lag(amount) OVER (PARTITION BY zip, column_name ORDER BY month) AS change
    FROM imputed_cells
    WHERE NOT annual AND NOT regexp_matches(column_name, '_(mom|yoy)_pct$')
)
SELECT
    a.column_name AS feature_1, b.column_name AS feature_2,
    nullif(corr(a.amount, b.amount), 'NaN') AS r_level,
    nullif(corr(a.change, b.change), 'NaN') AS r_diff,
    abs(r_level) - abs(r_diff) AS r_drop
FROM cells AS a JOIN cells AS b USING (zip, month)
WHERE a.column_name < b.column_name
GROUP BY 1, 2
HAVING abs(r_level) >= 0.7
