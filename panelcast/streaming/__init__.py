"""Structured Streaming ingestion of sales deliveries."""
