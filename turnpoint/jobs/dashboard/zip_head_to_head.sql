-- The two best ZIPs and the eight features that moved their scores most.
-- needs: zip_snapshot, served_scores
WITH best AS (
    SELECT *, row_number() OVER (ORDER BY prob_transition DESC, zip)::INT AS position
    FROM zip_snapshot
    QUALIFY position <= 2
), entries AS (
    SELECT zip, unnest(drivers, recursive := true) FROM served_scores SEMI JOIN best USING (zip)
), strongest AS (
    SELECT list(feature ORDER BY weight DESC, feature)[:8] AS names
    FROM (SELECT feature, round(avg(abs(phi)), 9) AS weight FROM entries GROUP BY feature)
), reasons AS (
    SELECT zip, map(list(feature), list(phi)) AS phis, (SELECT names FROM strongest) AS names
    FROM entries
    GROUP BY zip
)
SELECT
    zip, position, place, cluster_name, score_pct, net_direction, prob_up, prob_stable, prob_down,
    phis IS NOT NULL AS explained,
    (SELECT names FROM strongest) AS top_features,
    [phis[name] FOR name IN names] AS top_phi
FROM best LEFT JOIN reasons USING (zip)
