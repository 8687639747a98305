"""Reproducible pseudo-random draws derived from row keys.

A draw depends only on a tag, a seed and the row's key columns, never on row
order or partitioning, so a rerun or a repartitioned plan draws the same
values.  The hash is the first eight hex digits of the MD5 of the
colon-joined key, read as an unsigned 32-bit integer; the same expression can
be written in other SQL engines, which lets tests recompute every draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash32(tag: str, seed: int, *keys: Column | str) -> Column:
    """Unsigned 32-bit hash of ``tag:seed:key1:key2...`` as a bigint."""
    parts = [F.lit(tag), F.lit(str(seed))]
    parts += [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8), 16, 10).cast("bigint")


def unit_draw(tag: str, seed: int, *keys: Column | str) -> Column:
    """Uniform draw in [0, 1) from the key hash."""
    return hash32(tag, seed, *keys) / F.lit(TWO_POW_32)


def hash32_sql(tag: str, seed: int, *keys: str) -> str:
    """The same hash in DuckDB SQL, for oracle queries in tests."""
    joined = ", ".join([f"'{tag}'", f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"CAST(('0x' || substr(md5(concat_ws(':', {joined})), 1, 8)) AS BIGINT)"
