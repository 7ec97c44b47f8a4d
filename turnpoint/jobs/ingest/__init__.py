"""Jobs that ingest and clean the raw inputs."""
