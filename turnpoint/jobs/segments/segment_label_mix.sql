-- The labels of each segment, and of all.
-- needs: modeling_set
SELECT
    coalesce(segment, 'All') AS cluster_name,
    count(*) FILTER (transition_direction = -1) AS n_down,
    count(*) FILTER (transition_direction = 0) AS n_stable,
    count(*) FILTER (transition_direction = 1) AS n_up,
    count(*) AS n_total,
    100 * n_down / n_total AS pct_down,
    100 * n_stable / n_total AS pct_stable,
    100 * n_up / n_total AS pct_up
FROM (
    SELECT coalesce(cluster_name, 'unknown') AS segment, transition_direction
    FROM modeling_set LEFT JOIN zip_segments USING (zip))
GROUP BY ROLLUP (segment)
HAVING n_total > 0
