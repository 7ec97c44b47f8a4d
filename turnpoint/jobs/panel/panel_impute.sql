-- The filled panel.
-- needs: imputed_cells
PIVOT (SELECT zip, month, year(month)::INT AS year, column_name, amount FROM imputed_cells)
ON column_name IN (
    'home_value_index', 'median_sale_price', 'median_list_price', 'median_price_per_sqft',
    'median_list_price_per_sqft', 'homes_sold', 'pending_sales', 'new_listings', 'inventory',
    'median_days_on_market', 'avg_sale_to_list_ratio', 'pct_sold_above_list',
    'pct_off_market_in_2wks', 'mortgage_rate_30yr', 'mortgage_rate_15yr', 'mortgage_rate_5_1_arm',
    'mortgage_arm_spread', 'median_household_income', 'median_owner_home_value',
    'median_gross_rent', 'owner_occupancy_rate', 'business_establishments', 'total_employment',
    'annual_payroll', 'q1_payroll', 'avg_pay_per_employee', 'tax_returns_filed',
    'adjusted_gross_income', 'wages_and_salaries', 'taxable_interest_income',
    'ordinary_dividends', 'home_value_mom_pct', 'home_value_yoy_pct', 'sale_price_mom_pct',
    'sale_price_yoy_pct', 'inventory_mom_pct', 'inventory_yoy_pct')
USING max(amount)
GROUP BY zip, month, year
