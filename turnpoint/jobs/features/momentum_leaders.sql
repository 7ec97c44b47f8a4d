-- The study ZIPs furthest above their baseline in the latest month.
-- needs: model_features, zip_universe_load
WITH latest AS (
    SELECT * FROM model_features SEMI JOIN zip_universe_load USING (zip)
    QUALIFY month = max(month) OVER ()
)
SELECT
    zip, month, row_number() OVER (ORDER BY home_value_vs_baseline DESC, zip)::INT AS position,
    home_value_vs_baseline, home_value_yoy_pct, home_value_accel, inventory_yoy_pct
FROM latest
WHERE home_value_vs_baseline IS NOT NULL
QUALIFY position <= 15
