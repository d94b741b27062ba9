"""Structured Streaming jobs over the order, line and API-batch feeds."""
