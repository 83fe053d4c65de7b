"""Structured Streaming jobs: reading streams, request scoring and incremental ETL."""
