-- Each feature's moments and quartiles.
-- needs: feature_cells
SELECT
    feature, count(amount) AS n, favg(amount) AS mean, stddev_samp(amount) AS std,
    min(amount) AS min_value,
    quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.75) AS p75,
    max(amount) AS max_value,
    CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(centred) END
        AS skewness
FROM (SELECT *, amount - avg(amount) OVER (PARTITION BY feature) AS centred FROM feature_cells)
GROUP BY feature
