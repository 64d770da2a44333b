"""Structured Streaming jobs over arriving requests and form answers."""
