-- Monthly means of the readable weekly rates.
WITH weeks AS (
    SELECT try_cast(week_date AS DATE) AS day, try_cast(COLUMNS('^pmms') AS DOUBLE)
    FROM mortgage_rates
    WHERE regexp_full_match(week_date, ' *\d{4}-\d\d-\d\d *')
)
SELECT
    last_day(day) AS month,
    count(*) AS n_rows,
    avg(pmms30) FILTER (isfinite(pmms30)) AS mortgage_rate_30yr,
    avg(pmms15) FILTER (isfinite(pmms15)) AS mortgage_rate_15yr,
    avg(pmms51) FILTER (isfinite(pmms51)) AS mortgage_rate_5_1_arm,
    avg(pmms51spread) FILTER (isfinite(pmms51spread)) AS mortgage_arm_spread
FROM weeks
WHERE day IS NOT NULL
GROUP BY ALL
