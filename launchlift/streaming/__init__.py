"""Structured Streaming jobs over arriving ride files."""
