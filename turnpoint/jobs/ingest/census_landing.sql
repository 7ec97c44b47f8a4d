-- Pages, records and ZIPs per dataset and year.
-- needs: usable_census_pages, latest_census_records
SELECT
    dataset, survey_year,
    count(*) AS n_pages,
    count(*) - count(zip_place) AS failed_pages,
    coalesce(sum(len(records)), 0)::BIGINT AS n_records,
    (SELECT count(*) FROM latest_census_records AS r
        WHERE r.dataset = pages.dataset AND r.year = pages.survey_year) AS n_zips,
    count(zip_place) > 0 AS loaded
FROM census_pages AS pages LEFT JOIN usable_census_pages USING (response_id, dataset, survey_year)
GROUP BY dataset, survey_year
