-- How often keys repeat in each raw source.
-- needs: market_versions
WITH raw (source, text) AS (
    SELECT 'zip_universe', region_name FROM zip_universe
    UNION ALL SELECT 'home_values', region_name FROM home_values
    UNION ALL SELECT 'rent_index', region_name FROM rent_index
    UNION ALL SELECT 'zip_places', zip FROM zip_places
), repeats AS (
    SELECT source, count(*) AS copies FROM raw
    WHERE regexp_full_match(text, ' *[0-9]+ *')
    GROUP BY source, format('{:0>5}', trim(text, ' '))
    UNION ALL
    SELECT 'market_tracker', count(*) FROM market_versions GROUP BY zip, month
)
SELECT
    source,
    coalesce(sum(copies), 0)::BIGINT AS n_rows,
    count(copies) AS n_keys,
    n_rows - n_keys AS duplicate_rows,
    count(*) FILTER (copies > 1) AS repeated_keys,
    coalesce(max(copies), 0) AS max_rows_per_key
FROM unnest(['zip_universe', 'home_values', 'rent_index', 'zip_places', 'market_tracker'])
    AS sources (source)
LEFT JOIN repeats USING (source)
GROUP BY source
