-- The cells of both wide index tables, from each ZIP's newest row.
WITH cells AS (
    SELECT 'home' AS kind, region_id, region_name, heading, amount
    FROM home_values UNPIVOT INCLUDE NULLS (amount FOR heading IN (COLUMNS('^m\d{4}_\d\d_\d\d$')))
    UNION ALL
    SELECT 'rent', region_id, region_name, heading, amount
    FROM rent_index UNPIVOT INCLUDE NULLS (amount FOR heading IN (COLUMNS('^m\d{4}_\d\d_\d\d$')))
)
SELECT
    kind,
    format('{:0>5}', trim(region_name, ' ')) AS zip,
    last_day(strptime(heading, 'm%Y_%m_%d')) AS month,
    CASE WHEN isfinite(amount) THEN amount END AS amount
FROM cells
WHERE regexp_full_match(region_name, ' *[0-9]+ *')
QUALIFY region_id = max(region_id) OVER (PARTITION BY kind, zip)
