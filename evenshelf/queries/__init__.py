"""Predefined reports over a folder of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Jobs
that save output write to a new folder in the shared scratch space. Each module has a matching
``*_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""
