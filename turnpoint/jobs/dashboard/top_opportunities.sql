-- The ZIPs with a high score, best first.
-- needs: zip_snapshot
SELECT
    zip, row_number() OVER (ORDER BY prob_transition DESC, zip) AS position,
    place, state, cluster_name, prob_transition, score_pct
FROM zip_snapshot
WHERE prob_transition >= 0.6
