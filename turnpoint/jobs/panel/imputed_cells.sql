-- The filtered panel with a row per cell and its gaps filled.
-- needs: panel_zip_filter
WITH neighbours AS (
    SELECT
        zip, month, column_name, amount,
        column_name IN (
            'median_household_income', 'median_owner_home_value', 'median_gross_rent',
            'owner_occupancy_rate', 'business_establishments', 'total_employment',
            'annual_payroll', 'q1_payroll', 'avg_pay_per_employee', 'tax_returns_filed',
            'adjusted_gross_income', 'wages_and_salaries', 'taxable_interest_income',
            'ordinary_dividends') AS annual,
        last_value(amount IGNORE NULLS) OVER behind AS earlier,
        last_value(amount IGNORE NULLS) OVER ahead AS later,
        date_diff('month', max(if(amount IS NULL, NULL, month)) OVER behind, month) AS since,
        date_diff('month', month, min(if(amount IS NULL, NULL, month)) OVER ahead) AS until
    FROM panel_zip_filter UNPIVOT INCLUDE NULLS (
        amount FOR column_name IN (COLUMNS(* EXCLUDE (zip, month, year, market_coverage))))
    WINDOW
        behind AS (PARTITION BY zip, column_name ORDER BY month),
        ahead AS (PARTITION BY zip, column_name ORDER BY month DESC)
)
SELECT zip, month, column_name, annual, amount AS observed, coalesce(
    amount,
    CASE WHEN NOT annual THEN earlier + (later - earlier) / (since + until) * since END,
    earlier,
    later) AS amount
FROM neighbours
