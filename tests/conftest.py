"""Shared fixtures: one local Spark session, dataset folders and DuckDB views."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("health_records", "score_requests", "intake_lines",
          "matrix_shapes", "matrix_cells", "matrix_tasks")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rareclass-test-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("rareclass-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return "NaN" if math.isnan(f) else f
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _coarse(v):
    """A sort key that tolerates last-digit differences of doubles."""
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2 ** 53:
            return ("n", v)
        return ("n", float(f"{v:.5g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _sorted(rows):
    normed = [tuple(_norm_value(x) for x in r) for r in rows]
    return sorted(normed, key=lambda r: tuple(_coarse(x) for x in r))


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return _sorted([tuple(r) for r in df.select(*columns).collect()])


def rows_of_duck(con, sql, columns):
    quoted = ", ".join(f'"{c}"' for c in columns)
    return _sorted(con.execute(f"SELECT {quoted} FROM ({sql})").fetchall())


def assert_same_rows(spark_df, con, sql, rel=1e-9, abs_tol=1e-9):
    """The Spark result and the DuckDB result hold the same multiset of rows;
    doubles agree to a relative (or absolute) tolerance."""
    cols = spark_df.columns
    got = rows_of_spark(spark_df, cols)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), (len(got), len(want))
    mismatched = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel, abs_tol)]
    assert not mismatched, mismatched[:5]
