-- The signals' means in each direction.
-- needs: labelled_scores
SELECT
    transition_direction, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
    avg(COLUMNS('^(fwd|delta)_'))
FROM labelled_scores
GROUP BY transition_direction
