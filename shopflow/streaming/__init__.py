"""Structured Streaming jobs: classification, revenue, latest extraction, ingest, counts."""
