"""Structured Streaming jobs over submitted web order forms."""
