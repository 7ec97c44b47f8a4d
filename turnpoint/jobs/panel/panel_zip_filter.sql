-- The study years of the ZIPs that are kept.
-- needs: panel_build, gap_streak_report
SELECT
    panel_build.* EXCLUDE (
        rent_value_index, rent_to_value_ratio, rent_mom_pct, rent_yoy_pct, price_drops,
        months_of_supply, months_of_supply_mom_pct, months_of_supply_yoy_pct),
    market_coverage
FROM panel_build JOIN gap_streak_report USING (zip)
WHERE verdict = 'kept' AND year BETWEEN 2018 AND 2024
