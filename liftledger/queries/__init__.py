"""Predefined report queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one Parquet file or folder per input table. Queries that persist tables write
to a new folder under ``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with
equivalent DuckDB SQL, which the tests use as an independent reference implementation.
"""
