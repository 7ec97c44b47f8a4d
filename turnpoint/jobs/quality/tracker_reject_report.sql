-- What becomes of the feed lines of each region type.
-- needs: typed_tracker_lines, zip_universe_load
SELECT
    coalesce(lines.region_type, '(null)') AS region_type,
    CASE
        WHEN coalesce(lines.region_type, '') NOT ILIKE '%zip%' THEN 'not_zip_type'
        WHEN zip IS NULL THEN 'no_zip'
        WHEN source_rows IS NULL THEN 'outside_universe'
        ELSE 'kept' END AS outcome,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER () AS share,
    count(DISTINCT zip) AS n_zips
FROM typed_tracker_lines AS lines LEFT JOIN zip_universe_load USING (zip)
GROUP BY 1, 2
