"""Structured Streaming jobs over arriving sample lines."""
