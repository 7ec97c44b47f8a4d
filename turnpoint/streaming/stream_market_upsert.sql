-- The current line of each ZIP and month once the whole feed has arrived.
-- needs: market_versions
SELECT * EXCLUDE (last_updated, recency) FROM market_versions WHERE recency = 1
