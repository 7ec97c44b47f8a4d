-- Fifty bins between the 2nd and 98th percentile of each signal and direction.
-- needs: labelled_scores
WITH cells AS (
    SELECT
        signal, transition_direction, amount,
        quantile_cont(amount, 0.02) OVER w AS low,
        quantile_cont(amount, 0.98) OVER w AS high,
        unnest(range(50))::INT AS bin
    FROM labelled_scores UNPIVOT (amount FOR signal IN (COLUMNS('^delta_')))
    WINDOW w AS (PARTITION BY signal, transition_direction)
), edges AS (
    SELECT
        signal, transition_direction, bin,
        low + bin * ((high - low) / 50) AS bin_low,
        low + (bin + 1) * ((high - low) / 50) AS bin_high,
        greatest(amount, low) AS clipped
    FROM cells
)
SELECT
    * EXCLUDE (clipped),
    count(*) FILTER (clipped >= bin_low AND (clipped < bin_high OR bin = 49)) AS n
FROM edges
GROUP BY ALL
