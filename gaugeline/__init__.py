"""Batch and streaming analytics for feeds of keyed sensor readings, on PySpark."""

__version__ = "0.1.0"
