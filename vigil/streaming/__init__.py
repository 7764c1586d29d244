"""Structured Streaming jobs: ingest, windowed counts, moving averages, live postings."""
