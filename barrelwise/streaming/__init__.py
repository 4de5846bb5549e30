"""Incremental, restartable Structured Streaming jobs."""
