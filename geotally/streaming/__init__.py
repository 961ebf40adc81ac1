"""Structured Streaming jobs: running counts, rankings, ingestion and upserts over arriving files."""
