"""Structured Streaming jobs: incremental ingest of landed hits and catalog export."""
