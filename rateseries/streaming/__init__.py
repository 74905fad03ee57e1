"""Structured Streaming versions of the daily load and the raw-file ingest."""
