"""Structured Streaming jobs over live tick feeds."""
