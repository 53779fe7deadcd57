"""Structured Streaming jobs: continuous ingest and continuous search answers."""
