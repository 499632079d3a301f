"""Structured Streaming jobs over landed order files."""
