-- The standardised change of three signals from the year before a month to the year after.
-- needs: panel_impute
WITH deltas AS (
    SELECT
        zip, month,
        avg(home_value_yoy_pct) OVER ahead AS fwd_price,
        avg(inventory_mom_pct) OVER ahead AS fwd_inventory,
        avg(pct_sold_above_list) OVER ahead AS fwd_competitiveness,
        fwd_price - avg(home_value_yoy_pct) OVER behind AS delta_price,
        fwd_inventory - avg(inventory_mom_pct) OVER behind AS delta_inventory,
        fwd_competitiveness - avg(pct_sold_above_list) OVER behind AS delta_competitiveness
    FROM panel_impute
    WINDOW
        ahead AS (PARTITION BY zip ORDER BY month ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING),
        behind AS (PARTITION BY zip ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
    QUALIFY count(home_value_yoy_pct + inventory_mom_pct + pct_sold_above_list) OVER ahead = 12
        AND count(home_value_yoy_pct + inventory_mom_pct + pct_sold_above_list) OVER behind = 12
), standardised AS (
    SELECT *, coalesce(
        (COLUMNS('delta_(.*)') - avg(COLUMNS('delta_(.*)')) OVER ())
        / nullif(stddev_samp(COLUMNS('delta_(.*)')) OVER (), 0), 0) AS "z_\1"
    FROM deltas
)
SELECT
    * REPLACE (-z_inventory AS z_inventory),
    (z_price - z_inventory + z_competitiveness) / 3 AS transition_score
FROM standardised
