"""Predefined queries with default settings over a directory of tables (see `sources.catalog`).

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables put them in a new
directory under `spark.checkpoint.dir`. The `*_sql` modules contain equivalent DuckDB SQL queries,
which the tests use as reference implementations.
"""
