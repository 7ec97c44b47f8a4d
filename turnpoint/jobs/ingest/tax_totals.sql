-- Tax totals per ZIP and year.
WITH lines AS (
    SELECT
        *,
        coalesce(bool_or(agi_stub = 0) OVER file, false) AS has_totals,
        CASE WHEN NOT has_totals AND count(agi_stub) OVER file > 0 THEN 0 END AS empty_sum
    FROM (SELECT DISTINCT * FROM tax_returns)
    WHERE regexp_full_match(file_name, 'soi_[0-9]{4}\.csv')
    WINDOW file AS (PARTITION BY file_name)
)
SELECT
    format('{:0>5}', trim(zipcode, ' ')) AS zip,
    file_name[5:8]::INT AS year,
    coalesce(sum(n1), max(empty_sum)) AS tax_returns_filed,
    coalesce(sum(a00100), max(empty_sum)) AS adjusted_gross_income,
    coalesce(sum(a00200), max(empty_sum)) AS wages_and_salaries,
    coalesce(sum(a00300), max(empty_sum)) AS taxable_interest_income,
    coalesce(sum(a00600), max(empty_sum)) AS ordinary_dividends
FROM lines
WHERE regexp_full_match(zipcode, ' *[0-9]+ *') AND (agi_stub = 0 OR NOT has_totals)
GROUP BY ALL
