-- Each model's newest score and summary per ZIP once all scores have arrived.
-- needs: distinct_scores
SELECT
    model_name, zip,
    max(month) AS month,
    arg_max(cluster_name, month) AS cluster_name,
    arg_max(prob_transition, month) AS prob_transition,
    count(*) AS n_months,
    count(*) FILTER (prob_transition >= 0.6) AS high_months,
    avg(prob_transition) AS avg_score,
    max(prob_transition) AS peak_score
FROM distinct_scores
GROUP BY model_name, zip
