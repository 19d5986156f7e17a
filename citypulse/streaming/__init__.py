"""Structured Streaming jobs: live ingest, change state and running means."""
