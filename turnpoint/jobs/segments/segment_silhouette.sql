-- Silhouettes by their definition, from the distance of every two ZIPs.
-- needs: zip_matrix_scaling
WITH points AS (
    SELECT zip, cluster_id, list(z ORDER BY feature) AS point
    FROM zip_matrix_scaling JOIN zip_segments USING (zip)
    GROUP BY ALL
), means AS (
    SELECT
        a.zip, a.cluster_id, b.cluster_id AS other_id,
        avg(list_distance(a.point, b.point)) AS distance
    FROM points AS a LEFT JOIN points AS b ON a.zip != b.zip
    GROUP BY ALL
)
SELECT
    zip, cluster_id,
    min(distance) FILTER (other_id = cluster_id) AS own_distance,
    min(distance) FILTER (other_id != cluster_id) AS other_distance,
    coalesce(
        (other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0), 0
    ) AS silhouette
FROM means
GROUP BY zip, cluster_id
