-- The derived features' nulls, within and after warm-up.
-- needs: feature_cells, imputed_cells
WITH derived AS (
    SELECT zip, month, feature, amount IS NULL AS missing
    FROM feature_cells
    WHERE feature NOT IN (SELECT DISTINCT column_name FROM imputed_cells)
), cells AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY zip, feature ORDER BY month) AS place,
        CASE
            WHEN feature = 'all' THEN 17
            WHEN contains(feature, '_3m_') THEN 2
            WHEN regexp_matches(feature, '_12m_avg|_accel|_vs_baseline') THEN 11
            ELSE 0
        END + coalesce(try_cast(regexp_extract(feature, '_lag(\d+)$', 1) AS INT), 0) AS warmup
    FROM (
        SELECT * FROM derived
        UNION ALL
        SELECT zip, month, 'all', bool_or(missing) FROM derived GROUP BY zip, month)
)
SELECT
    feature,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (NOT missing) AS n_complete,
    min(month) FILTER (NOT missing) AS first_month,
    warmup AS warmup_months,
    count(*) FILTER (missing AND place > warmup) AS unexpected_missing
FROM cells
GROUP BY feature, warmup
