"""Structured Streaming jobs: history ingest, per-collection summaries, live snapshot assembly."""
