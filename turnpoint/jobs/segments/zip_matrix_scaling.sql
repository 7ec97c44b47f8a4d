-- The complete matrix rows, standardised across ZIPs.
-- needs: zip_feature_matrix
SELECT
    zip, feature, raw_value,
    coalesce((raw_value - avg(raw_value) OVER w) / nullif(stddev_pop(raw_value) OVER w, 0), 0) AS z,
    abs(z) > 5 AS extreme
FROM (SELECT * FROM zip_feature_matrix WHERE COLUMNS(*) IS NOT NULL)
UNPIVOT (raw_value FOR feature IN (COLUMNS('_(mean|slope)$')))
WINDOW w AS (PARTITION BY feature)
