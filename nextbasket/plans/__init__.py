"""Whole jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir, ...)``; ``data_dir`` holds one Parquet
file per table (``receipt_lines.parquet``, ``products.parquet``, ...). Jobs
that store results write them under a fresh run folder in the session's
shared output folder and return a DataFrame read back from storage.
"""
