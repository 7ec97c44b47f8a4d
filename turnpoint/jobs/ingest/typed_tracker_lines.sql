-- Every feed line with its ZIP, real dates and finite measures.
SELECT
    nullif(regexp_extract(region_label, '[0-9]{5,}'), '') AS zip,
    line_id,
    CASE WHEN regexp_full_match(COLUMNS('^period_.*'), ' *\d{4}-\d\d-\d\d *')
        THEN try_cast(COLUMNS('^period_.*') AS DATE) END AS "\0",
    region_type, region_label, property_type,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (
            line_id, period_begin, period_end, region_type, region_label, property_type,
            last_updated)))
        THEN COLUMNS(* EXCLUDE (
            line_id, period_begin, period_end, region_type, region_label, property_type,
            last_updated)) END,
    last_updated
FROM market_tracker
