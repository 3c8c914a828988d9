"""Structured Streaming ingestion of batch files as they land."""
