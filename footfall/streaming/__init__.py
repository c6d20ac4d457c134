"""Structured Streaming jobs: continuous ingest, live counts, event-time windows and deduplication."""
