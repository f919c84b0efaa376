"""Structured Streaming jobs: continuous upload ingestion and a running missing-value profile."""
