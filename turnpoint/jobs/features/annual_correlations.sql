-- Pearson correlations of the annual measures, once per ZIP and year.
-- needs: imputed_cells
WITH years AS (
    SELECT DISTINCT zip, year(month) AS year, column_name, observed FROM imputed_cells WHERE annual
)
SELECT
    a.column_name AS feature_1, b.column_name AS feature_2,
    count(a.observed + b.observed) AS n_rows,
    nullif(corr(a.observed, b.observed), 'NaN') AS r_level,
    coalesce(abs(r_level) >= 0.85, false) AS high
FROM years AS a JOIN years AS b USING (zip, year)
WHERE a.column_name < b.column_name
GROUP BY 1, 2
