-- Every version of the all-residential figures; recency 1 is the one that holds.
-- needs: typed_tracker_lines
SELECT
    zip, last_day(period_begin) AS month, line_id, last_updated,
    row_number() OVER (
        PARTITION BY zip, last_day(period_begin)
        ORDER BY last_updated DESC NULLS LAST, line_id DESC) AS recency,
    median_sale_price, median_list_price, median_ppsf AS median_price_per_sqft,
    median_list_ppsf AS median_list_price_per_sqft, homes_sold, pending_sales, new_listings,
    inventory, months_of_supply, median_dom AS median_days_on_market,
    avg_sale_to_list AS avg_sale_to_list_ratio, sold_above_list AS pct_sold_above_list,
    price_drops, off_market_in_two_weeks AS pct_off_market_in_2wks
FROM typed_tracker_lines
WHERE region_type ILIKE '%zip%' AND property_type = 'All Residential'
    AND zip IS NOT NULL AND period_begin IS NOT NULL
