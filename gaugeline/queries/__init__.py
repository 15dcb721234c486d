"""Predefined queries over a data directory that contains one ``<table>.parquet`` file or directory per feed.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Queries backed by a streaming job run it
over all available input, in a new directory under ``spark.checkpoint.dir``, and return its stored output.
A ``<NAME>_SQL`` constant next to a function holds the equivalent DuckDB query, used by the tests.
"""
