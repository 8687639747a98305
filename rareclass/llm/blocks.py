"""Splitting the members of large groups into blocks that tasks compare two at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.session import cut_lineage


def pair_blocks(keys: DataFrame, group: str, member: str, block_size: int) -> DataFrame:
    """Where the members of every group with more than one of them meet, two blocks at a time.

    A group of up to ``block_size`` members is one block.  A larger one is
    dealt into as many as it needs, by a hash of the member, and each row goes
    along with every block it must meet.  Adds ``left_block``, ``right_block``
    and ``side`` (0 for members of the left block, 1 for those of the right).
    ``keys`` should be narrow, as all of it is shuffled; join what the
    comparison needs to the few rows that come back.
    """
    sizes = cut_lineage(keys.groupBy(group).agg(F.count("*").alias("size")).where("size > 1").select(
        group, F.ceil(F.col("size") / block_size).cast("int").alias("blocks")), "group-sizes")
    placed = keys.join(sizes, group).withColumn(
        "own", F.pmod(F.xxhash64(member, F.lit("block")), F.col("blocks")).cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *keys.columns, F.least("own", "other").alias("left_block"), F.greatest("own", "other").alias("right_block"),
        F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("side"))
