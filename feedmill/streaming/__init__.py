"""Structured Streaming jobs: the ingest service, live reports, upserts, joins and alerts."""
