"""End-to-end jobs: ingest, build and publish the curated layer, answer search logs."""
