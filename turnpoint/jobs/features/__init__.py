"""Feature engineering and exploratory analysis jobs."""
