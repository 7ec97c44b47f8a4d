-- How often each ZIP had each direction, ranked.
-- needs: labelled_scores
SELECT
    zip,
    count(*) AS total_months,
    count(*) FILTER (transition_direction = 1) / count(*) AS up_rate,
    count(*) FILTER (transition_direction = 0) / count(*) AS stable_rate,
    count(*) FILTER (transition_direction = -1) / count(*) AS down_rate,
    row_number() OVER (ORDER BY up_rate DESC, zip) AS up_position,
    row_number() OVER (ORDER BY down_rate DESC, zip) AS down_position
FROM labelled_scores
GROUP BY zip
