"""Structured Streaming versions of the rules, the queue and the CSV ingest."""
