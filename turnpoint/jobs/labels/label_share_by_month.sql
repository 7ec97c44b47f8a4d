-- The labels of each month.
-- needs: labelled_scores
SELECT
    month,
    count(*) AS n_zips,
    count(*) FILTER (transition_direction = -1) AS n_down,
    count(*) FILTER (transition_direction = 0) AS n_stable,
    count(*) FILTER (transition_direction = 1) AS n_up,
    100 * avg(transition_next_12m) AS pct_transitioning
FROM labelled_scores
GROUP BY month
