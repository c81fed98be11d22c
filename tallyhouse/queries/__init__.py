"""Predefined queries over a data directory. Each function takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that can be expressed in plain SQL have a reference statement, ``<FUNCTION NAME>_SQL``, written in DuckDB's
dialect over views named after the feeds. It documents the expected result, and tests check that the two match.
"""
