-- The labelled rows with complete features.
-- needs: complete_features, labelled_scores
SELECT complete_features.*, transition_next_12m, transition_direction
FROM complete_features JOIN labelled_scores USING (zip, month)
