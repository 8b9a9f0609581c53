"""Structured Streaming jobs over the customer message stream."""
