"""Input ingestion, type conversion and ordering."""
