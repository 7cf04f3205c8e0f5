"""Structured Streaming jobs: raw ingest and stream-driven refresh."""
