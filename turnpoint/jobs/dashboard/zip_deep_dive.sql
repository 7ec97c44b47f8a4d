-- Every monthly score of the current ZIPs with its reasons, strongest first.
-- needs: distinct_scores, zip_snapshot
WITH scores AS (
    FROM distinct_scores WHERE model_name = 'monthly'
), reasons AS (
    SELECT
        zip, month,
        list(feature ORDER BY abs(phi) DESC, feature) AS features,
        list(phi ORDER BY abs(phi) DESC, feature) AS phis,
        sum(phi) AS phi_total
    FROM (SELECT zip, month, unnest(drivers, recursive := true) FROM scores)
    GROUP BY zip, month
)
SELECT
    zip, month, place, state, current.cluster_name, prob_transition,
    prob_up - prob_down AS net_direction,
    CASE
        WHEN abs(net_direction) <= 0.15 THEN 'Stable'
        WHEN net_direction > 0 THEN 'Heating'
        WHEN net_direction < 0 THEN 'Cooling' END AS direction,
    features IS NOT NULL AS explained, features, phis AS phi, phi_total,
    (zip, month) IN (SELECT (zip, max(month)) FROM reasons GROUP BY zip) AS is_default
FROM scores
JOIN (SELECT zip, place, state, cluster_name FROM zip_snapshot) AS current USING (zip)
LEFT JOIN reasons USING (zip, month)
