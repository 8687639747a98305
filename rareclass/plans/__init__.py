"""Jobs: each reads a dataset folder and returns the DataFrame it computes.

A job function takes ``(spark, tables_dir)``; ``tables_dir`` holds one
Parquet table per name.  Check SQL for DuckDB sits beside a job where
the result can be stated in SQL; tests compare the two.
"""
