-- Bounds and scales from the training months, and the test values under them.
-- needs: modeling_set
WITH cells AS (
    SELECT year(month) AS year, feature, amount
    FROM modeling_set UNPIVOT (amount FOR feature IN (
        COLUMNS(* EXCLUDE (zip, month, transition_next_12m, transition_direction))))
), bounds AS (
    SELECT
        feature, quantile_cont(amount, 0.01) AS clip_low, quantile_cont(amount, 0.99) AS clip_high
    FROM cells
    WHERE year <= 2020
    GROUP BY feature
), clipped AS (
    SELECT *, least(greatest(amount, clip_low), clip_high) AS x
    FROM cells JOIN bounds USING (feature)
)
SELECT
    feature, clip_low, clip_high,
    favg(x) FILTER (year <= 2020) AS center,
    if(clip_low = clip_high, 1, stddev_pop(x) FILTER (year <= 2020)) AS spread,
    (favg(x) FILTER (year = 2021) - center) / spread AS test_mean,
    (min(x) FILTER (year = 2021) - center) / spread AS test_min,
    (max(x) FILTER (year = 2021) - center) / spread AS test_max
FROM clipped
GROUP BY feature, clip_low, clip_high
