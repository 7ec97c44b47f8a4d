-- Each source's share of a month's ZIPs.
-- needs: source_flags
SELECT
    month, count(*) AS n_zips, avg(COLUMNS('^(avg|has)_')),
    year(month) BETWEEN 2018 AND 2022 AS in_core_window
FROM source_flags
GROUP BY month
