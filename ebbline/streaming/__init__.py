"""Structured Streaming queries that incrementally update stored tables as events arrive."""
