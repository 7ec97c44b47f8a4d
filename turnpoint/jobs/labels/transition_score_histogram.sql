-- Eighty bins between the lowest and the highest transition score.
-- needs: transition_scores
WITH cells AS (
    SELECT
        transition_score AS score,
        min(score) OVER () AS low,
        (max(score) OVER () - low) / 80 AS width,
        unnest(range(80))::INT AS bin
    FROM transition_scores
), edges AS (
    SELECT score, bin, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high FROM cells
)
SELECT
    bin, bin_low, bin_high,
    count(*) FILTER (score >= bin_low AND (score < bin_high OR bin = 79)) AS n
FROM edges
GROUP BY ALL
