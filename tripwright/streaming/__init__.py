"""Structured Streaming jobs over trip records and erasure requests arriving as files."""
