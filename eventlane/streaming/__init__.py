"""Structured Streaming jobs: ingest, de-duplication, windowed counts,
delivery and compaction."""
