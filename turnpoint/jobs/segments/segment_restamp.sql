-- The issued scores under the current segments.
SELECT zip, score_month, model_name, segments.cluster_id, segments.cluster_name, prob_transition
FROM issued_scores LEFT JOIN zip_segments AS segments USING (zip)
