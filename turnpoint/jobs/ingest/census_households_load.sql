-- Household figures per study ZIP and year.
-- needs: latest_census_records, zip_universe_load
WITH records AS (
    SELECT zip, year, header, [nullif(number, -666666666) FOR number IN numbers] AS known
    FROM latest_census_records SEMI JOIN zip_universe_load USING (zip)
    WHERE dataset = 'households' AND year BETWEEN 2013 AND 2022
)
SELECT
    zip, year,
    known[list_position(header, 'B19013_001E')] AS median_household_income,
    known[list_position(header, 'B25077_001E')] AS median_owner_home_value,
    known[list_position(header, 'B25064_001E')] AS median_gross_rent,
    known[list_position(header, 'B25003_002E')] / nullif(
        known[list_position(header, 'B25003_002E')] + known[list_position(header, 'B25003_003E')],
        0) AS owner_occupancy_rate
FROM records
