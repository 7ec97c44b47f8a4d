-- The issued scores, each once.
SELECT DISTINCT * RENAME (score_month AS month) FROM issued_scores
