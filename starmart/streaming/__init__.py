"""Structured Streaming jobs: exactly-once feed ingest, running aggregates, watermarks and upserts."""
