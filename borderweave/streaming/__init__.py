"""Structured Streaming jobs over arriving survey faces."""
