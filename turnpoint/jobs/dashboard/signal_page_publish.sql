-- Every ZIP under its four selections, ranked within each.
-- needs: zip_snapshot, map_layer
WITH selections AS (
    SELECT *, round(net_direction, 9) AS lean
    FROM zip_snapshot JOIN map_layer USING (zip, place, cluster_name),
        unnest([state, 'All']) AS states(state_choice),
        unnest([cluster_name, 'All']) AS clusters(cluster_choice)
), ranked AS (
    SELECT
        *,
        row_number() OVER (selection ORDER BY prob_transition DESC, zip) AS by_score,
        row_number() OVER (selection ORDER BY lean DESC NULLS LAST, zip) AS from_top,
        row_number() OVER (selection ORDER BY lean NULLS LAST, zip) AS from_bottom
    FROM selections
    WINDOW selection AS (PARTITION BY state_choice, cluster_choice)
)
SELECT
    state_choice, cluster_choice, zip, place, prob_transition, net_direction,
    map_score, map_direction, has_shape,
    if(prob_transition >= 0.60, by_score, NULL) AS opportunity_position,
    if(lean IS NOT NULL AND from_top <= 15, from_top, NULL)::INT AS heating_position,
    if(lean IS NOT NULL AND from_bottom <= 15, from_bottom, NULL)::INT AS cooling_position
FROM ranked
