-- The feature rows that have all 70 modelling features.
-- needs: feature_build
WITH extended AS (
    SELECT
        *,
        business_establishments / nullif(lag(business_establishments, 12) OVER w, 0) - 1
            AS business_establishments_yoy_pct,
        total_employment / nullif(lag(total_employment, 12) OVER w, 0) - 1
            AS total_employment_yoy_pct,
        median_household_income / nullif(lag(median_household_income, 12) OVER w, 0) - 1
            AS median_household_income_yoy_pct,
        median_gross_rent / nullif(lag(median_gross_rent, 12) OVER w, 0) - 1
            AS median_gross_rent_yoy_pct
    FROM feature_build
    WINDOW w AS (PARTITION BY zip ORDER BY month)
)
SELECT * FROM extended WHERE COLUMNS(*) IS NOT NULL
