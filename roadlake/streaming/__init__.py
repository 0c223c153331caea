"""Structured Streaming jobs: feed ingestion, windowed counts, upserts and joins."""
