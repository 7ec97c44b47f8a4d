-- Per panel row, its share of null cells and a 1 for each source that it has.
-- needs: panel_build
SELECT
    zip, month,
    1 - list_count([*COLUMNS(* EXCLUDE (zip, month))]) / 46 AS avg_missing_rate,
    sign(list_count([home_value_index, rent_value_index])) AS has_index,
    sign(list_count([
        median_sale_price, pending_sales, new_listings, inventory, months_of_supply,
        median_days_on_market, avg_sale_to_list_ratio, pct_sold_above_list, price_drops,
        pct_off_market_in_2wks])) AS has_market,
    sign(list_count([
        median_household_income, median_owner_home_value, median_gross_rent,
        owner_occupancy_rate])) AS has_households,
    sign(list_count([
        business_establishments, total_employment, annual_payroll, q1_payroll,
        avg_pay_per_employee])) AS has_business,
    sign(list_count([
        tax_returns_filed, adjusted_gross_income, wages_and_salaries, taxable_interest_income,
        ordinary_dividends])) AS has_tax,
    sign(list_count([*COLUMNS('^mortgage_')])) AS has_mortgage
FROM panel_build
