"""Structured Streaming jobs over topic records."""
