-- Missing values per column, overall and in the core window.
-- needs: panel_cells
WITH scoped AS (
    SELECT 'all' AS scope, * FROM panel_cells
    UNION ALL
    SELECT 'core', * FROM panel_cells WHERE year(month) BETWEEN 2018 AND 2022
)
SELECT
    scope, column_name,
    count(*) AS n_rows,
    count(*) - count(amount) AS n_missing,
    n_missing / n_rows AS missing_rate,
    100 * count(amount) < 60 * n_rows AS sparse
FROM scoped
GROUP BY scope, column_name
