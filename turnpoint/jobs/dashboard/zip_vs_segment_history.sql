-- Each ZIP's charted features next to its segment's monthly means.
-- needs: model_features, distinct_scores
WITH history AS (
    SELECT
        zip, month, cluster_name AS segment, home_value_mom_pct, home_value_accel,
        home_value_vs_baseline, home_value_mom_3m_avg, home_value_mom_12m_avg,
        inventory_mom_12m_avg, avg_sale_to_list_ratio_lag6, pct_sold_above_list_lag6,
        inventory_yoy_pct, dom_vs_baseline
    FROM (SELECT * FROM model_features WHERE COLUMNS(*) IS NOT NULL) JOIN zip_segments USING (zip)
    WHERE month >= DATE '2019-06-01'
), compared AS (
    SELECT *, avg(COLUMNS('.*_.*')) OVER (PARTITION BY segment, month) AS "\0_segment_avg"
    FROM history
)
SELECT compared.* RENAME (segment AS cluster_name), prob_transition
FROM compared LEFT JOIN (FROM distinct_scores WHERE model_name = 'monthly') USING (zip, month)
