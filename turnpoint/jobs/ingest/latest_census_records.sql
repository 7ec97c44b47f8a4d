-- Per dataset, year and valid ZIP, the record that holds, with its cells as numbers.
-- needs: usable_census_pages
WITH records AS (
    SELECT * EXCLUDE (records), unnest(records) AS cells, generate_subscripts(records, 1) AS place
    FROM usable_census_pages
)
SELECT
    dataset, survey_year AS year, format('{:0>5}', trim(cells[zip_place], ' ')) AS zip, header,
    [if(isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) FOR cell IN cells]
        AS numbers
FROM records
WHERE regexp_full_match(cells[zip_place], ' *[0-9]+ *')
QUALIFY row_number() OVER (
    PARTITION BY dataset, survey_year, zip ORDER BY response_id DESC, place DESC) = 1
