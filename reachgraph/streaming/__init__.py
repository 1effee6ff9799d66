"""Structured Streaming jobs that incrementally update tables as logs and uploads arrive."""
