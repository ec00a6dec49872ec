"""Restartable Structured Streaming jobs: change data capture, loading and live aggregations."""
