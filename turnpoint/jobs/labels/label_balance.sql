-- The size and class split of each fold's training and test rows.
-- needs: walk_forward_folds
SELECT
    test_year, role, count(*) AS n_rows, count(DISTINCT zip) AS n_zips,
    count(*) FILTER (transition_direction = -1) AS n_down,
    count(*) FILTER (transition_direction = 0) AS n_stable,
    count(*) FILTER (transition_direction = 1) AS n_up,
    avg(transition_next_12m) AS positive_rate
FROM walk_forward_folds
GROUP BY test_year, role
