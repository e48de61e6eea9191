"""Structured Streaming building blocks with exactly-once semantics across restarts."""
