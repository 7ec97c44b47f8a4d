-- Business figures per study ZIP and year.
-- needs: latest_census_records, zip_universe_load
SELECT
    zip, year,
    numbers[list_position(header, 'ESTAB')] AS business_establishments,
    numbers[list_position(header, 'EMP')] AS total_employment,
    numbers[list_position(header, 'PAYANN')] AS annual_payroll,
    numbers[list_position(header, 'PAYQTR1')] AS q1_payroll,
    annual_payroll / nullif(total_employment, 0) AS avg_pay_per_employee
FROM latest_census_records SEMI JOIN zip_universe_load USING (zip)
WHERE dataset = 'business' AND year BETWEEN 2018 AND 2022
