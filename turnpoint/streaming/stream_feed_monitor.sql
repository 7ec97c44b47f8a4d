-- The feed's counts per reporting month once all of it has arrived.
-- needs: tracker_prepare
WITH lines AS (
    SELECT DISTINCT
        *,
        last_day(period_begin) AS month,
        timezone('UTC', last_updated::TIMESTAMPTZ)::DATE - last_day(period_begin) AS lag_days
    FROM tracker_prepare
    WHERE period_begin IS NOT NULL
)
SELECT
    month,
    count(*) AS n_lines,
    count(*) FILTER (lag_days > 60) AS n_late,
    count(*) FILTER (homes_sold + inventory + sold_above_list IS NULL) AS n_incomplete,
    max(lag_days)::INT AS max_lag_days
FROM lines
GROUP BY month
