-- Missing rows and wholly missing ZIPs per year and measure.
-- needs: panel_cells
WITH shares AS (
    SELECT
        year(month)::INT AS year, column_name,
        100 * (1 - count(amount) / count(*)) AS row_missing_pct,
        100 * (1 - count(DISTINCT zip) FILTER (amount IS NOT NULL) / count(DISTINCT zip))
            AS zip_missing_pct
    FROM panel_cells
    WHERE year(month) BETWEEN 2018 AND 2024 AND column_name != 'year'
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY year ORDER BY zip_missing_pct DESC, column_name)::INT
        AS year_rank
FROM shares
