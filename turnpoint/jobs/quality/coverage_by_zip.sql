-- Each source's share of a ZIP's months.
-- needs: source_flags
WITH scoped AS (
    SELECT 'all' AS scope, * FROM source_flags
    UNION ALL
    SELECT 'core', * FROM source_flags WHERE year(month) BETWEEN 2018 AND 2022
)
SELECT
    scope, zip, count(*) AS n_months, avg(COLUMNS('^(avg|has)_')),
    max(has_market) = 0 AS no_market_data
FROM scoped
GROUP BY scope, zip
