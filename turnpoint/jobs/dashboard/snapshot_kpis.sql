-- The headline figures under every grouping by state and cluster.
-- needs: zip_snapshot
SELECT
    coalesce(s.state, 'All') AS state,
    coalesce(s.cluster_name, 'All') AS cluster_name,
    count(*) AS n_zips,
    count(*) FILTER (prob_transition >= 0.6) AS n_high,
    avg(prob_transition) AS avg_score,
    median(prob_transition) AS median_score,
    count(*) FILTER (direction = 'Heating') AS n_heating,
    count(*) FILTER (direction = 'Cooling') AS n_cooling,
    n_zips - n_heating - n_cooling AS n_stable,
    avg(net_direction) AS avg_net
FROM zip_snapshot AS s
GROUP BY CUBE (s.state, s.cluster_name)
HAVING n_zips > 0
