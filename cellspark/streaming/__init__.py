"""Structured Streaming jobs: record ingest, latest-value upserts, mutation apply, text-file watch."""
