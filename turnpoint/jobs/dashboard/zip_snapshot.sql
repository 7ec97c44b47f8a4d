-- The served scores with place, state and direction.
-- needs: served_scores, place_names
SELECT
    zip, month, cluster_id, cluster_name,
    if(zip[:3]::INT BETWEEN 270 AND 289, 'NC', 'SC') AS state,
    coalesce(place, '') AS place,
    prob_transition,
    round_even(100 * prob_transition, 1) AS score_pct,
    prob_down, prob_stable, prob_up,
    prob_up - prob_down AS net_direction,
    CASE
        WHEN abs(net_direction) <= 0.15 THEN 'Stable'
        WHEN net_direction > 0 THEN 'Heating'
        WHEN net_direction < 0 THEN 'Cooling' END AS direction
FROM served_scores LEFT JOIN place_names USING (zip)
