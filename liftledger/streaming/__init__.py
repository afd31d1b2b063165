"""Structured Streaming jobs that incrementally update the same tables as events arrive."""
