"""Structured Streaming jobs: alert streams, running counts and landing."""
