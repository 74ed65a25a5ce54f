"""Batch jobs. Each takes ``(spark, data_dir, run)``, reads its input tables from ``data_dir`` and returns a DataFrame."""
