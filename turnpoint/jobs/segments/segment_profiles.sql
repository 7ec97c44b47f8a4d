-- Each segment's centre and box plot per feature.
-- needs: zip_matrix_scaling
WITH cells AS (
    SELECT
        cluster_id, feature, raw_value,
        quantile_cont(raw_value, 0.25) OVER w AS p25,
        quantile_cont(raw_value, 0.5) OVER w AS p50,
        quantile_cont(raw_value, 0.75) OVER w AS p75,
        raw_value BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside
    FROM zip_matrix_scaling JOIN zip_segments USING (zip)
    WINDOW w AS (PARTITION BY cluster_id, feature)
)
SELECT
    cluster_id, feature, count(*) AS n_zips, avg(raw_value) AS centroid,
    (centroid - avg(centroid) OVER centres) / (stddev_samp(centroid) OVER centres + 1e-9)
        AS centroid_z,
    p25, p50, p75,
    min(raw_value) FILTER (inside) AS whisker_low,
    max(raw_value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM cells
GROUP BY cluster_id, feature, p25, p50, p75
WINDOW centres AS (PARTITION BY feature)
