-- Each ZIP's place from its last line in the lookup.
SELECT
    format('{:0>5}', trim(zip, ' ')) AS zip,
    last(city || ', ' || state_code ORDER BY line_id) AS place
FROM zip_places
WHERE regexp_full_match(zip, ' *[0-9]+ *')
GROUP BY 1
