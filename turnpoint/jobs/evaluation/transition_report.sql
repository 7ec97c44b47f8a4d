-- The confusion matrix of the 2024 scores, cut at one half.
-- needs: forecast_validation
WITH judged AS (
    SELECT actual_transition AS transition, (prob_transition >= 0.5)::INT AS guess
    FROM forecast_validation
    WHERE actual_transition IS NOT NULL
), counts AS (
    SELECT
        transition,
        count(guess) AS support,
        count(*) FILTER (guess = 0) AS pred_other,
        count(*) FILTER (guess = 1) AS pred_heating,
        count(*) FILTER (guess = transition) AS hits,
        (SELECT count(*) FROM judged AS other WHERE other.guess = classes.transition) AS guessed
    FROM unnest([0, 1]) AS classes (transition) LEFT JOIN judged USING (transition)
    GROUP BY transition
)
SELECT
    * EXCLUDE (hits, guessed),
    hits / greatest(guessed, 1) AS precision,
    hits / greatest(support, 1) AS recall,
    2 * hits / greatest(guessed + support, 1) AS f1,
    avg(f1) OVER () AS macro_f1,
    sum(hits) OVER () / greatest(sum(support) OVER (), 1) AS accuracy
FROM counts
