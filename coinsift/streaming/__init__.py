"""Structured Streaming jobs over the change feeds."""
