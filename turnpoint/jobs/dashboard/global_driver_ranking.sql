-- The fifteen features with the largest mean absolute contribution.
-- needs: distinct_scores
SELECT
    feature,
    row_number() OVER (ORDER BY avg(abs(phi)) DESC, feature)::INT AS position,
    count(*) AS n_rows,
    avg(abs(phi)) AS mean_abs_phi
FROM (SELECT unnest(drivers, recursive := true) FROM distinct_scores WHERE model_name = 'monthly')
GROUP BY feature
QUALIFY position <= 15
