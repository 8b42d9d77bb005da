"""Structured Streaming jobs: the event router, sales ingestion and stream-maintained tables."""
