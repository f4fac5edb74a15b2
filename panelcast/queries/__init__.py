"""Predefined jobs and reports over a directory of input tables.

Each takes `(spark, data_dir)` and returns a DataFrame. None modifies `data_dir`: jobs that update
a table work on a copy in a scratch directory. Each module's `_sql` counterpart defines equivalent
DuckDB queries, which the tests use as a reference.
"""
