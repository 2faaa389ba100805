"""Structured Streaming jobs that incrementally update tables as logs arrive."""
