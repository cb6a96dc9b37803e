"""Predefined queries that run the library against a directory of source tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use
a new warehouse under the session's shared scratch directory. Constants ending in ``_SQL`` hold
the equivalent DuckDB queries, and the tests compare the two results.
"""
