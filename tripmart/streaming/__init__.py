"""Structured Streaming ingest, refine and aggregates, and the update-log sink."""
