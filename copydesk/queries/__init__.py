"""Predefined reports and jobs over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate output is written to a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries
that verify the results independently.
"""
