"""Streaming jobs: exactly-once ingest, current-version state, and file scoring."""
