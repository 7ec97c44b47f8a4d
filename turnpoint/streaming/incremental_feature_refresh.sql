-- The production features of the whole feed, with what the delivery did to each row's line.
-- needs: model_features, market_versions
WITH versions AS (
    SELECT *, coalesce(last_updated >= TIMESTAMPTZ '2025-07-01 00:00:00+00', false) AS delivered
    FROM market_versions
), statuses AS (
    SELECT zip, month, CASE
        WHEN bool_and(delivered) THEN 'inserted'
        WHEN bool_or(delivered AND recency = 1) THEN 'restated'
        ELSE 'carried' END AS status
    FROM versions
    GROUP BY zip, month
)
SELECT * FROM model_features JOIN statuses USING (zip, month)
