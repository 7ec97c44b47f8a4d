-- Pearson correlations of all pairs of filled measures.
-- needs: imputed_cells
SELECT
    a.column_name AS feature_1, b.column_name AS feature_2,
    count(a.amount + b.amount) AS n_rows,
    nullif(corr(a.amount, b.amount), 'NaN') AS r_level,
    coalesce(abs(r_level) >= 0.85, false) AS high
FROM imputed_cells AS a JOIN imputed_cells AS b USING (zip, month)
WHERE a.column_name < b.column_name
GROUP BY 1, 2
