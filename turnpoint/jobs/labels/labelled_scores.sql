-- All transition scores, labelled by the quartiles of those with complete features.
-- needs: transition_scores, complete_features
WITH limits AS (
    SELECT quantile_cont(transition_score, 0.25) AS low, quantile_cont(transition_score, 0.75) AS up
    FROM transition_scores SEMI JOIN complete_features USING (zip, month)
)
SELECT
    *,
    (transition_score >= (SELECT up FROM limits))::INT AS transition_next_12m,
    CASE
        WHEN transition_score <= (SELECT low FROM limits) THEN -1
        WHEN transition_score >= (SELECT up FROM limits) THEN 1
        ELSE 0 END AS transition_direction
FROM transition_scores
WHERE (SELECT up FROM limits) IS NOT NULL
