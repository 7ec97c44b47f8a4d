"""Classification, clustering and explainability. Data stays on the executors; only models move."""
