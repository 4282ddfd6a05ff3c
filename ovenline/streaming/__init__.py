"""Structured Streaming jobs that keep report counts current as rows arrive."""
