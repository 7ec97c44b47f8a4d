-- The quality of the 2024 scores; the AUC comes from the positives' sum of mean ranks.
-- needs: forecast_validation
WITH judged AS (
    SELECT
        unnest([cluster_name, 'All']) AS name, zip, prob_transition AS score,
        actual_transition = 1 AS heated, prob_transition >= 0.5 AS flagged
    FROM forecast_validation
    WHERE actual_transition IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM judged
    WINDOW w AS (PARTITION BY name ORDER BY score)
), counts AS (
    SELECT
        name, count(*) AS n_rows, count(DISTINCT zip) AS n_zips,
        sum(mean_rank) FILTER (heated) AS rank_sum,
        count(*) FILTER (heated AND flagged) AS tp,
        count(*) FILTER (heated AND NOT flagged) AS fn,
        count(*) FILTER (NOT heated AND flagged) AS fp,
        count(*) FILTER (NOT heated AND NOT flagged) AS tn
    FROM ranked
    GROUP BY name
)
SELECT
    name AS cluster_name, n_rows, n_zips,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / ((tp + fn) * (fp + tn)) AS auc,
    (tp + tn) / n_rows AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / (tp + fn) AS recall,
    2 * tp / (2 * tp + fp + fn) AS f1_binary,
    (f1_binary + 2 * tn / (2 * tn + fp + fn)) / 2 AS f1_macro
FROM counts
WHERE tp + fn > 0 AND fp + tn > 0
