"""Incremental versions of the preparation jobs on Structured Streaming."""
