"""Read, clean and deduplicate the raw inputs to one row per key."""
