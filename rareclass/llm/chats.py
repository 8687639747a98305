"""Rendering logged conversations once, without the shorter snapshots of them.

Chat logs often hold a conversation again after every turn.  Each turn gets a
rolling hash of everything up to it.  A conversation whose last hash is an
inner hash of a longer one is a snapshot of it and goes, as do repeats of the
same conversation but the one with the smallest id.  Only hashes of the texts
are compared; the texts themselves are shuffled once, for the conversations
that stay.

Messages are read by ``turn``, those without a number last.  Messages that share
a turn all count: system, user, assistant, then other roles, and by text within
a role.  Only exact repeats (same conversation, turn, role and text) count once.
When conversations are compared, messages that share a turn and a role follow
one another by their hashes instead.
A null role reads as ``user``, a null text as empty.  Messages without a
conversation id belong to no conversation and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareclass.session import cut_lineage
from rareclass.sources.tables import read_table

TURN = "<|im_start|>%s\n%s<|im_end|>\n"
#: Who speaks first when messages share a turn; other roles follow.
ROLES = ["system", "user", "assistant"]


def messages(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of each message, and the ``rank`` of its role within a turn."""
    rank = F.coalesce(*(F.when(F.col("role") == role, i) for i, role in enumerate(ROLES)), F.lit(len(ROLES)))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("rank", rank)


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """One row per message with its ``place`` from 1 and a 128-bit hash of all messages up to it.

    Hashes of (place, role, text) combine by exclusive or, which a running
    window keeps up without holding earlier messages.
    """
    seeds = ("h1", "h2")
    said = messages(turns).select("conv_id", "turn", "rank", "role", *(
        F.xxhash64(F.lit(seed), "text").alias(seed) for seed in seeds)).distinct()
    so_far = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "rank", "role", *seeds)
    placed = said.withColumn("place", F.row_number().over(so_far))
    up_to = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select("conv_id", "place", *(
        F.bit_xor(F.xxhash64("place", "role", seed)).over(up_to).alias(seed) for seed in seeds))


def maximal_conversations(hashes: DataFrame) -> DataFrame:
    """Ids of the conversations that no longer one begins with."""
    ends = hashes.groupBy("conv_id").agg(F.max(F.struct("place", "h1", "h2")).alias("last"))
    inner = hashes.join(ends.select("conv_id", F.col("last.place").alias("n")), "conv_id").where("place < n").select(
        F.struct("place", "h1", "h2").alias("last")).distinct()
    return ends.groupBy("last").agg(F.min("conv_id").alias("conv_id")).join(inner, "last", "left_anti").select("conv_id")


def render(turns: DataFrame) -> DataFrame:
    """One training text per conversation: its messages in order, each between role and end marks."""
    said = F.array_sort(F.collect_set(F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "rank", "role", "text")))
    text = F.transform("said", lambda m: F.format_string(TURN, m["role"], m["text"]))
    return messages(turns).groupBy("conv_id").agg(said.alias("said")).select(
        "conv_id", F.size("said").cast("long").alias("n_turns"), F.array_join(text, "").alias("text"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text of every conversation that isn't a snapshot or repeat of another."""
    turns = read_table(spark, tables_dir, "conversations")
    hashes = cut_lineage(with_prefix_hashes(turns), "turn-hashes")
    return render(turns.join(maximal_conversations(hashes), "conv_id", "left_semi"))
