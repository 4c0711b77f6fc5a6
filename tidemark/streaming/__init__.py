"""Structured Streaming forms of the incremental warehouse jobs."""
