"""Ranks and running counts of the values of many columns, without sorting the rows in one task.

Equal values are counted first.  The distinct values of all columns are range
partitioned together and added up within each partition; the totals of the
partitions before, a few numbers for each, complete the running counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.session import cut_lineage


def running_counts(counts: DataFrame, sums: Sequence[str]) -> DataFrame:
    """``counts`` (``column_name``, ``value`` and the columns ``sums``) with ``upto_<s>``: each sum up to and with its value.

    ``counts`` has one row per column and value.  The result is a written table.
    """
    width = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so every reader must see the same written partitions.
    dealt = cut_lineage(counts.repartitionByRange(width, "column_name", "value").withColumn(
        "part", F.spark_partition_id()), "ranges")
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("column_name", "part").agg(*(F.sum(s).alias(s) for s in sums)).select(
        "column_name", "part", *(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"before_{s}") for s in sums))
    within = Window.partitionBy("column_name", "part").orderBy("value")
    # At most one row per column and partition is broadcast.
    return cut_lineage(dealt.withColumns({f"upto_{s}": F.sum(s).over(within) for s in sums}).join(
        F.broadcast(totals), ["column_name", "part"]).select(
        *counts.columns, *((F.col(f"upto_{s}") + F.col(f"before_{s}")).alias(f"upto_{s}") for s in sums)), "running-counts")


def with_midranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``df``, each value replaced by its ascending rank; equal values share the mean of their ranks.

    NULL stays NULL.  ``df`` is read twice, so it should be a written table.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = df.select(F.inline(entries)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    ranks = running_counts(counts, ["n"]).select(
        "column_name", "value", (F.col("upto_n") - (F.col("n") - 1) / 2).alias("rank"))
    out = df.select(*(F.col(c).cast("double").alias(c) for c in columns))
    for c in columns:
        of = ranks.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("rank").alias(f"rank_{c}"))
        out = out.join(of, c, "left")
    return out.select(*(F.col(f"rank_{c}").alias(c) for c in columns))
