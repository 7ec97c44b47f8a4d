-- Correlations and covariances among the score and its parts.
-- needs: transition_scores
WITH cells AS (
    SELECT zip, month, component, amount
    FROM transition_scores UNPIVOT (amount FOR component IN (COLUMNS('^(z_|transition_score)')))
)
SELECT
    a.component AS component_1, b.component AS component_2,
    nullif(corr(a.amount, b.amount), 'NaN') AS correlation,
    covar_samp(a.amount, b.amount) AS covariance
FROM cells AS a JOIN cells AS b USING (zip, month)
WHERE a.component <= b.component
GROUP BY ALL
