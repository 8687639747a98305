"""Least squares and principal directions from triangular factors.

A tall table of numbers is reduced to the triangular factor of its QR
decomposition: each partition keeps one small factor, and factors are stacked
and decomposed again, many at a time (Demmel et al., SIAM J. Sci. Comput. 34,
2012).  Everything that least squares needs is in it, and unlike sums of products
it doesn't square the condition number, so nearly collinear columns keep their
digits.  Only factors, as wide and as high as the table has columns, leave the
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Factors of partitions that one task stacks before they come to the Spark driver.
STACKED = 64


def triangular_factors(df: DataFrame, columns: Sequence[Column], by: Column | None = None) -> dict[int, np.ndarray]:
    """The triangular factor of the rows ``columns``, for each value of the integer ``by`` (0 without it).

    All values must be finite numbers.  ``by`` should take a few values only, as
    every partition holds a factor for each.
    """
    width = len(columns)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        part = 0
        for batch in batches:
            part = int(batch["part"][0].as_py()) if len(batch) else part
            # A record holds one row at first, and a whole factor later.
            height = np.diff(batch["row"].offsets.to_numpy()) // width
            groups = np.repeat(batch["by"].to_numpy(zero_copy_only=False), height)
            rows = batch["row"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for group in np.unique(groups).tolist():
                stacked = np.concatenate([held.get(group, np.zeros((0, width))), rows[groups == group]])
                held[group] = np.linalg.qr(stacked, mode="r")
        yield pa.RecordBatch.from_arrays(
            [pa.array([part // STACKED] * len(held), pa.int64()), pa.array(list(held), pa.int64()),
             pa.array([r.ravel() for r in held.values()], pa.list_(pa.float64()))], names=["part", "by", "row"])

    def stacked(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(reduced(iter(rows.combine_chunks().to_batches())))

    schema = "part long, by long, row array<double>"
    rows = df.select(F.spark_partition_id().cast("long").alias("part"), (F.lit(0) if by is None else by).cast("long").alias("by"),
                     F.array(*[c.cast("double") for c in columns]).alias("row"))
    found = rows.mapInArrow(reduced, schema).groupBy("part").applyInArrow(stacked, schema).collect()
    out: dict[int, np.ndarray] = {}
    for r in found:
        factor = np.concatenate([out.get(r["by"], np.zeros((0, width))), np.array(r["row"]).reshape(-1, width)])
        out[r["by"]] = np.linalg.qr(factor, mode="r")
    return out


def independent(factor: np.ndarray, tolerance: float = 1e-10) -> list[int]:
    """Numbers of the columns that aren't a linear combination of earlier ones."""
    kept: list[int] = []
    for j, column in enumerate(factor.T):
        rest = column
        if kept:
            scale = np.linalg.norm(factor[:, kept], axis=0)
            basis, _ = np.linalg.qr(factor[:, kept] / scale)
            rest = column - basis @ (basis.T @ column)
            rest = rest - basis @ (basis.T @ rest)
        if np.linalg.norm(rest) > tolerance * np.linalg.norm(column):
            kept.append(j)
    return kept


def principal_directions(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of squares along the orthogonal directions of greatest variance, in falling order, and these directions (rows).

    The entry of greatest size in each direction is positive.
    """
    padded = np.concatenate([factor, np.zeros((factor.shape[1],) * 2)])
    _, sizes, directions = np.linalg.svd(padded, full_matrices=False)
    largest = directions[np.arange(len(directions)), np.abs(directions).argmax(1)]
    return sizes ** 2, directions * np.sign(largest)[:, None]
