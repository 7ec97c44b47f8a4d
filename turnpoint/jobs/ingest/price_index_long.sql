-- Home values and rents by ZIP and month.
-- needs: index_cells
SELECT
    zip, month,
    max(amount) FILTER (kind = 'home') AS home_value_index,
    max(amount) FILTER (kind = 'rent') AS rent_value_index
FROM index_cells
GROUP BY ALL
