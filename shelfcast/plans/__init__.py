"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the source tables and is read-only. Queries that write output use a new directory under
``spark.checkpoint.dir``; call the underlying job to choose the output path. Each ``*_sql`` module provides
DuckDB reference SQL for the matching query module, and the tests compare their results.
"""
