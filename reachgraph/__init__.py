"""Audience analytics on Spark: segments, similarity graphs, look-alikes and recommendations."""

__version__ = "0.1.0"
