"""Structured Streaming jobs: the same transformations, run per micro-batch."""
