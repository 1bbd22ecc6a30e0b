"""Structured Streaming ingestion of change topics into keyed tables."""
