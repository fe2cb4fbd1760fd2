"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output under ``spark.checkpoint.dir`` and return the stored result.
The ``*_sql`` modules define equivalent DuckDB queries, and the tests compare the results.
"""
