-- The winning model's scores of its newest month.
-- needs: distinct_scores, model_card_summary
SELECT * FROM distinct_scores
WHERE model_name = if(
    EXISTS (FROM model_card_summary WHERE is_current AND winner = 'monthly'), 'monthly', 'v3')
QUALIFY month = max(month) OVER ()
