-- Sixty bins between each main feature's 1st and 99th percentile.
-- needs: feature_cells
WITH ranges AS (
    SELECT feature, quantile_cont(amount, 0.01) AS low, quantile_cont(amount, 0.99) AS high
    FROM feature_cells
    WHERE amount IS NOT NULL AND feature IN (
        'home_value_mom_3m_avg', 'sale_price_mom_3m_avg', 'home_value_accel', 'sale_price_accel',
        'home_value_vs_baseline', 'inventory_vs_baseline', 'price_to_income_ratio',
        'rent_to_income_ratio')
    GROUP BY feature
), bins AS (
    SELECT
        feature, bin::INT AS bin,
        low + bin * ((high - low) / 60) AS bin_low,
        low + (bin + 1) * ((high - low) / 60) AS bin_high
    FROM (SELECT *, unnest(range(60)) AS bin FROM ranges)
)
SELECT bins.*, count(*) FILTER (clipped >= bin_low AND (clipped < bin_high OR bin = 59)) AS n
FROM bins JOIN (
    SELECT feature, greatest(amount, low) AS clipped
    FROM feature_cells JOIN ranges USING (feature)
    WHERE amount IS NOT NULL) USING (feature)
GROUP BY ALL
