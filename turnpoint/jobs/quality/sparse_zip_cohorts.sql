-- The unusable columns, and the gaps of the others in sparse and other ZIPs.
-- needs: panel_cells
WITH counts AS (
    SELECT zip, column_name, count(*) AS cells, count(*) - count(amount) AS gaps
    FROM panel_cells
    WHERE year(month) BETWEEN 2018 AND 2024 AND column_name != 'year'
    GROUP BY ALL
), overall AS (
    SELECT
        column_name,
        100 * sum(gaps) / sum(cells) AS missing_pct,
        missing_pct >= 60 OR column_name SIMILAR TO 'price_drops|months_of_supply.*' AS dropped
    FROM counts
    GROUP BY column_name
), used AS (
    SELECT *, 100 * sum(gaps) OVER w > 35 * sum(cells) OVER w AS sparse
    FROM counts JOIN overall USING (column_name)
    WHERE NOT dropped
    WINDOW w AS (PARTITION BY zip)
), cohorts AS (
    SELECT
        column_name,
        count(*) FILTER (100 * gaps > 35 * cells) AS bad_zips,
        100 * bad_zips / count(*) AS bad_zip_pct,
        100 * sum(gaps) FILTER (sparse) / sum(cells) FILTER (sparse) AS missing_sparse_pct,
        100 * sum(gaps) FILTER (NOT sparse) / sum(cells) FILTER (NOT sparse) AS missing_other_pct,
        missing_sparse_pct - missing_other_pct AS diff_pct
    FROM used
    GROUP BY column_name
)
SELECT * FROM overall LEFT JOIN cohorts USING (column_name)
