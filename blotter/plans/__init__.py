"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one Parquet file or directory per table, named ``<table>.parquet``. Queries
that write intermediate output use a new directory under ``spark.checkpoint.dir``. Where a result
can be expressed in SQL, the matching ``_sql`` module provides a DuckDB reference query, and the
tests compare the two.
"""
