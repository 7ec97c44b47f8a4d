-- The contributions behind each ZIP's newest explained score.
-- needs: distinct_scores
WITH newest AS (
    SELECT zip, month, drivers FROM distinct_scores
    WHERE model_name = 'monthly' AND len(drivers) > 0
    QUALIFY month = max(month) OVER (PARTITION BY zip)
)
SELECT
    *,
    row_number() OVER (PARTITION BY zip ORDER BY abs(phi) DESC, feature)::INT AS position,
    phi > 0 AS raises_score
FROM (SELECT zip, month, unnest(drivers, recursive := true) FROM newest)
