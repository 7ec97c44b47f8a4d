-- All five-word shingles of all documents against those of all items of five words or more.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
), shingles AS (
    SELECT DISTINCT side, id,
        unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS shingle
    FROM (SELECT side, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_item_shingles
    FROM shingles WHERE side = 'item'
)
SELECT id AS doc_id, item_id, count(*) AS n_shared, n_item_shingles,
    count(*) / n_item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE side = 'document'
GROUP BY id, item_id, n_item_shingles
HAVING 5 * count(*) >= 4 * n_item_shingles
