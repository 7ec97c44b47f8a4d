-- How skewed each panel measure is.
-- needs: imputed_cells
WITH centred AS (
    SELECT *, amount - avg(amount) OVER (PARTITION BY column_name) AS deviation FROM imputed_cells
), skewed AS (
    SELECT
        column_name AS measure,
        count(amount) AS n,
        CASE WHEN n < 3 THEN NULL WHEN min(amount) = max(amount) THEN 0 ELSE skewness(deviation) END
            AS skewness
    FROM centred
    GROUP BY column_name
)
SELECT
    *,
    CASE
        WHEN abs(skewness) > 2 THEN 'high'
        WHEN abs(skewness) > 1 THEN 'notable'
        WHEN skewness IS NOT NULL THEN 'slight' END AS degree
FROM skewed
