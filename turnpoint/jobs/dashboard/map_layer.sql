-- The served scores with what is known of their outlines.
-- needs: zip_snapshot, boundary_load
SELECT
    zip, place, cluster_name,
    if(isfinite(prob_transition), least(greatest(prob_transition, 0), 1), 0) AS map_score,
    if(isfinite(net_direction), least(greatest(net_direction, -1), 1), 0) AS map_direction,
    file_id IS NOT NULL AS has_shape, geometry_type, n_points
FROM zip_snapshot LEFT JOIN boundary_load USING (zip)
