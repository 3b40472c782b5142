"""Structured Streaming jobs that update tables as files and link events arrive."""
