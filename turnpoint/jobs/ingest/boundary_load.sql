-- The newest outline of each ZIP.
-- needs: area_features
SELECT
    format('{:0>5}', trim(json_extract_string(properties, '$.ZCTA5CE20'), ' ')) AS zip,
    * EXCLUDE (place, properties)
FROM area_features
WHERE regexp_full_match(json_extract_string(properties, '$.ZCTA5CE20'), ' *[0-9]+ *')
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY file_id DESC, place DESC) = 1
