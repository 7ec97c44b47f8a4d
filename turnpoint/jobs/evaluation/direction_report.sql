-- The confusion matrix of the 2024 direction forecasts.
-- needs: forecast_validation
WITH judged AS (
    SELECT
        actual_direction AS direction,
        list_position([prob_down, prob_stable, prob_up], greatest(prob_down, prob_stable, prob_up))
            - 2 AS guess
    FROM forecast_validation
    WHERE actual_direction + prob_down + prob_stable + prob_up IS NOT NULL
), counts AS (
    SELECT
        direction,
        count(guess) AS support,
        count(*) FILTER (guess = -1) AS pred_down,
        count(*) FILTER (guess = 0) AS pred_stable,
        count(*) FILTER (guess = 1) AS pred_up,
        count(*) FILTER (guess = direction) AS hits,
        (SELECT count(*) FROM judged AS other WHERE other.guess = classes.direction) AS guessed
    FROM unnest([-1, 0, 1]) AS classes (direction) LEFT JOIN judged USING (direction)
    GROUP BY direction
)
SELECT
    * EXCLUDE (hits, guessed),
    hits / greatest(guessed, 1) AS precision,
    hits / greatest(support, 1) AS recall,
    2 * hits / greatest(guessed + support, 1) AS f1,
    avg(f1) OVER () AS macro_f1,
    sum(hits) OVER () / greatest(sum(support) OVER (), 1) AS accuracy
FROM counts
