"""Restartable, incremental ingestion of landed responses with Structured Streaming."""
