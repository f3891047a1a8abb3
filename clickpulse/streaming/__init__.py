"""Structured Streaming jobs: the batch transforms run on unbounded input."""
