-- The current figures of each ZIP and month.
-- needs: market_versions
SELECT * EXCLUDE (line_id, last_updated, recency) FROM market_versions WHERE recency = 1
