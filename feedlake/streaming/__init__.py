"""Restartable Structured Streaming ingest of landed captures."""
