"""Predefined queries over a directory of log tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output use a new directory under ``spark.checkpoint.dir``. The ``*_SQL`` constant next to a query
holds the equivalent DuckDB SQL; the tests compare the two results.
"""
