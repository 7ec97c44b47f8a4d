-- Forty bins of the ZIPs' heating rates, and forty of their cooling rates.
-- needs: zip_transition_rates
WITH cells AS (
    SELECT
        rate, amount,
        min(amount) OVER w AS low,
        (max(amount) OVER w - low) / 40 AS width,
        unnest(range(40))::INT AS bin
    FROM zip_transition_rates UNPIVOT (amount FOR rate IN (up_rate, down_rate))
    WINDOW w AS (PARTITION BY rate)
), edges AS (
    SELECT *, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high FROM cells
)
SELECT
    rate, bin, bin_low, bin_high,
    count(*) FILTER (amount >= bin_low AND (amount < bin_high OR bin = 39)) AS n
FROM edges
GROUP BY ALL
