"""Entry points for all jobs and reports. Each takes ``(spark, data_dir)`` and runs on a feed archive.

Jobs write to a new directory under ``spark.checkpoint.dir`` and return the data they wrote.
The ``sql`` directory contains independent DuckDB SQL implementations of the same results.
"""
