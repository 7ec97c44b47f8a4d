-- Study ZIPs with and without household figures, per year.
-- needs: census_households_load, zip_universe_load
SELECT
    wanted::INT AS year,
    (SELECT count(*) FROM zip_universe_load) AS universe_zips,
    count(zip) AS matched_zips,
    (SELECT count(*) FROM zip_universe_load) - count(zip) AS missing_zips
FROM range(2013, 2023) AS years (wanted) LEFT JOIN census_households_load ON year = wanted
GROUP BY wanted
