-- The census responses that succeeded, are complete and name a ZIP column.
WITH parsed AS (
    SELECT
        response_id, dataset, survey_year,
        from_json(CASE WHEN json_valid(payload) THEN payload END, '[["VARCHAR"]]') AS lines
    FROM census_pages
    WHERE http_status = 200
)
SELECT
    response_id, dataset, survey_year, lines[1] AS header, lines[2:] AS records,
    coalesce(
        list_position(header, if(dataset = 'business', 'zip', 'zcta')),
        list_position(header, if(dataset = 'business', 'zip code', 'zip code tabulation area'))
    ) AS zip_place
FROM parsed
WHERE zip_place IS NOT NULL
