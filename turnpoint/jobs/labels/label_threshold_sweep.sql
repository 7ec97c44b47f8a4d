-- The rows at or above fifty thresholds.
-- needs: transition_scores
WITH ends AS (
    SELECT median(transition_score) AS a, quantile_cont(transition_score, 0.95) AS b, count(*) AS n
    FROM transition_scores
), steps AS (
    SELECT step::INT AS step, if(step = 49, b, a + step * (b - a) / 49) AS threshold, n
    FROM (SELECT *, unnest(range(50)) AS step FROM ends)
)
SELECT step, threshold, count(*) AS n_up, 100 * count(*) / n AS up_pct
FROM steps JOIN transition_scores ON transition_score >= threshold
GROUP BY step, threshold, n
