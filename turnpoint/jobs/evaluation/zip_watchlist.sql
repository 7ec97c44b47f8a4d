-- The ZIPs by their mean score in labelled months.
-- needs: distinct_scores, modeling_set
SELECT
    zip,
    row_number() OVER (ORDER BY round(avg(prob_transition), 9) DESC, zip) AS position,
    arg_min(cluster_name, month) AS cluster_name,
    count(*) AS n_months,
    avg(prob_transition) AS mean_score,
    avg(transition_next_12m) AS actual_up_rate,
    avg(transition_direction) AS mean_direction
FROM distinct_scores JOIN modeling_set USING (zip, month)
WHERE model_name = 'v3'
GROUP BY zip
