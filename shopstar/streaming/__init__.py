"""Structured Streaming jobs: continuous feed ingestion, payment checks and running totals."""
