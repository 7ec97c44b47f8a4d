-- Hits and false alarms at every distinct score.
-- needs: forecast_validation
SELECT DISTINCT
    prob_transition AS threshold,
    (sum(actual_transition) OVER w)::BIGINT AS true_positives,
    (sum(1 - actual_transition) OVER w)::BIGINT AS false_positives,
    true_positives / nullif(sum(actual_transition) OVER (), 0) AS tpr,
    false_positives / nullif(sum(1 - actual_transition) OVER (), 0) AS fpr
FROM forecast_validation
WHERE actual_transition IS NOT NULL
WINDOW w AS (ORDER BY prob_transition DESC)
