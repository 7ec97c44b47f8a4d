-- First stamps against current segments, with the best pairing of their numbers.
WITH RECURSIVE stamps AS (
    SELECT zip, arg_min(cluster_id, score_month) AS old_cluster_id
    FROM issued_scores
    WHERE model_name = 'monthly'
    GROUP BY zip
), cells AS (
    SELECT (cell // 5)::INT AS old_id, (cell % 5)::INT AS new_id, count(zip) AS n_zips
    FROM range(25) AS grid (cell)
    LEFT JOIN (SELECT * FROM stamps JOIN zip_segments USING (zip))
        ON old_cluster_id = cell // 5 AND cluster_id = cell % 5
    GROUP BY cell
), pairings (chosen, held) AS (
    SELECT []::INT[], 0::BIGINT
    UNION ALL
    SELECT list_append(chosen, new_id), held + n_zips
    FROM pairings JOIN cells ON old_id = len(chosen) AND NOT list_contains(chosen, new_id)
), best AS (
    SELECT * FROM pairings WHERE len(chosen) = 5 ORDER BY held DESC, chosen LIMIT 1
)
SELECT
    old_id AS old_cluster_id, new_id AS new_cluster_id, n_zips,
    (SELECT chosen FROM best)[old_id + 1] = new_id AS matched,
    (SELECT held FROM best) / nullif(sum(n_zips) OVER (), 0) AS agreement,
    (sum(n_zips) OVER () - (SELECT held FROM best))::BIGINT AS changed_zips
FROM cells
