-- The size, nulls and months of every stage.
-- needs: price_index_long, market_monthly, panel_build, panel_zip_filter, panel_impute
-- needs: feature_build, modeling_set
WITH stored (stage, zip, month, cells) AS (
    SELECT 'price_index_long', zip, month, [*COLUMNS(* EXCLUDE (zip, month))] FROM price_index_long
    UNION ALL
    SELECT 'market_monthly', zip, month, [*COLUMNS(* EXCLUDE (zip, month))] FROM market_monthly
    UNION ALL
    SELECT 'panel_build', zip, month, [*COLUMNS(* EXCLUDE (zip, month))] FROM panel_build
    UNION ALL
    SELECT 'panel_zip_filter', zip, month, [*COLUMNS(* EXCLUDE (zip, month))] FROM panel_zip_filter
    UNION ALL
    SELECT 'panel_impute', zip, month, [*COLUMNS(* EXCLUDE (zip, month))] FROM panel_impute
    UNION ALL
    SELECT 'feature_build', zip, month, [*COLUMNS(* EXCLUDE (zip, month))] FROM feature_build
    UNION ALL
    SELECT 'modeling_set', zip, month, [*COLUMNS(* EXCLUDE (zip, month))] FROM modeling_set
)
SELECT
    stage,
    count(zip) AS n_rows,
    count(DISTINCT zip) AS n_zips,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    min(month) AS first_month,
    max(month) AS last_month
FROM unnest([
    'price_index_long', 'market_monthly', 'panel_build', 'panel_zip_filter', 'panel_impute',
    'feature_build', 'modeling_set']) AS stages (stage)
LEFT JOIN stored USING (stage)
GROUP BY stage
