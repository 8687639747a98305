"""Access to text tables, and the split and samples that classifiers learn from."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareclass.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of ids that no classifier may learn from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each label, those with the smallest hashes of ``doc_id``.

    ``rows`` holds a ``doc_id`` once per label.  Adds ``class_weight``, the
    number of rows that each chosen row stands for.  The size of a class tells
    below which hash its sample lies, give or take six standard errors.  Only
    rows below it are shuffled and ranked, so that the task of a class gets
    little more than its sample, however large the class.  The sizes are
    broadcast: one row per class, for each of which a classifier holds weights.
    """
    sizes = rows.groupBy(label).agg(F.count("*").alias("class_rows"))
    hashed = F.xxhash64("doc_id")
    expected = per_class + 6 * math.sqrt(per_class) + 20
    near = rows.join(F.broadcast(sizes), label).where(
        hashed.cast("double") / 2.0 ** 64 + 0.5 <= F.lit(expected) / F.col("class_rows"))
    first = Window.partitionBy(label).orderBy(hashed, "doc_id")
    chosen = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_class)
    return chosen.withColumn(
        "class_weight", F.col("class_rows") / F.least("class_rows", F.lit(per_class))).drop("place", "class_rows")
