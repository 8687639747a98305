"""Reproducible train/test splits and label coding.

Every row is assigned by its own hash draw, so the assignment depends only on
its key (and class) and a seed: no shuffle, no dependence on order or
partitioning, and train and test are disjoint and complete by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.draws import unit_draw


def hash_split(df: DataFrame, keys: Sequence[str], train: float = 0.7, seed: int = 0) -> DataFrame:
    """Add ``split``: 'train' with probability ``train``, else 'test'."""
    draw = unit_draw("split", seed, *keys)
    return df.withColumn("split", F.when(draw < train, "train").otherwise("test"))


def stratified_split(df: DataFrame, keys: Sequence[str], label: str, train: float = 0.7,
                     seed: int = 0) -> DataFrame:
    """Split each class about ``train`` : 1 - ``train``; rows with a NULL label
    are dropped.  The draw hashes the class with the key, so each class is
    split independently."""
    draw = unit_draw("strat", seed, label, *keys)
    return (df.where(F.col(label).isNotNull())
            .withColumn("split", F.when(draw < train, "train").otherwise("test")))


def label_codes(df: DataFrame, label: str) -> DataFrame:
    """Per non-null label value: its rows and its code, 0 for the most frequent,
    ties by ascending value, as a frequency-ordered label indexer fits it."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per label value: a window over this tiny table is cheap.
    w = Window.orderBy(F.col("rows").desc(), F.col(label))
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("double"))
