"""Parquet tables of a dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers return lazy DataFrames so that Catalyst can push
filters and column pruning down into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HEALTH_RECORDS = "health_records"
SCORE_REQUESTS = "score_requests"
INTAKE_LINES = "intake_lines"
MATRIX_SHAPES = "matrix_shapes"
MATRIX_CELLS = "matrix_cells"
MATRIX_TASKS = "matrix_tasks"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset folder."""
    return spark.read.parquet(table_path(base_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a reader of what was written."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
