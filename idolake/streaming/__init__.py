"""Structured Streaming versions of the incremental lake jobs."""
