-- Both issued models on the labelled ZIP-months that they share.
-- needs: distinct_scores, modeling_set
WITH shared AS (
    SELECT
        model_name, prob_transition, transition_next_12m AS heated, transition_direction AS actual,
        CASE WHEN prob_down + prob_stable + prob_up IS NOT NULL THEN list_position(
            [prob_down, prob_stable, prob_up], greatest(prob_down, prob_stable, prob_up)) - 2
            END AS guess
    FROM distinct_scores JOIN modeling_set USING (zip, month)
    WHERE model_name IN ('v3', 'monthly')
    QUALIFY count(*) OVER (PARTITION BY zip, month) = 2
), ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM shared
    WINDOW w AS (PARTITION BY model_name ORDER BY prob_transition)
), classes AS (
    SELECT model_name, 2 * count(*) FILTER (actual = class AND guess = class) / greatest(
        count(guess) FILTER (actual = class) + count(*) FILTER (guess = class), 1) AS f1
    FROM (SELECT *, unnest([-1, 0, 1]) AS class FROM shared)
    GROUP BY model_name, class
), graded AS (
    SELECT
        model_name,
        count(heated) AS n_rows,
        (sum(heated * mean_rank) - sum(heated) * (sum(heated) + 1) / 2)
            / nullif(sum(heated) * sum(1 - heated), 0) AS auc,
        (SELECT coalesce(avg(f1), 0) FROM classes WHERE classes.model_name = models.model_name)
            AS macro_f1
    FROM unnest(['v3', 'monthly']) AS models (model_name) LEFT JOIN ranked USING (model_name)
    GROUP BY model_name
)
SELECT *, row_number() OVER (ORDER BY auc DESC, model_name = 'monthly') = 1 AS is_winner FROM graded
