"""Readers, writers and stores for persisting job output."""
