"""Predefined queries over a dataset directory, each with the signature ``(spark, data_dir)``.

Queries that write a table use a new directory under ``spark.checkpoint.dir``. Queries with exact
results have an equivalent DuckDB query in an adjacent ``*_SQL`` constant, and the tests compare
the two results.
"""
