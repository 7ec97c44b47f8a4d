-- The newest outline of each state.
-- needs: area_features
SELECT
    json_extract_string(properties, '$.STATEFP') AS state_fips,
    json_extract_string(properties, '$.NAME') AS state_name,
    * EXCLUDE (place, properties)
FROM area_features
WHERE state_fips IS NOT NULL AND json_extract_string(properties, '$.ZCTA5CE20') IS NULL
QUALIFY row_number() OVER (PARTITION BY state_fips ORDER BY file_id DESC, place DESC) = 1
