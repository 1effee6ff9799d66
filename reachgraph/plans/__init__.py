"""Batch jobs that combine operators with stores. Each job is safe to interrupt and rerun."""
