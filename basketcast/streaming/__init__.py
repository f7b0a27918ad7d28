"""Structured Streaming jobs over arriving weekly batch files."""
