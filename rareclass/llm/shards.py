"""Sharding by a fixed number of virtual slots.

Records hash into thousands of slots once and for ever.  Bytes are added up
per slot, and a small map says which shard holds each slot.  The map is a
table of versions: rebalancing writes a new version that moves whole slots and
leaves all others where they are, and readers take the latest one.

Null texts have no bytes; equal records share a slot.  An empty table gives an
empty result and a map of empty slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareclass.llm import corpus
from rareclass.session import cut_lineage, fresh_dir

SLOTS = 4096
SHARDS = 24
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
#: A shard may hold this share more than its part before it gives up slots.
SLACK = 0.02


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` in bytes, ``text_crc32`` and the virtual slot of each document."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32")).withColumn(
        "virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes of every virtual slot, empty ones included."""
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(sizes, "virtual_slot", "left").select("virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def first_map(sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Version 0 of the map: each slot, the largest first, goes to the shard with the fewest bytes so far.

    The number of slots is fixed, so one row can hold them all.
    """
    order = F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("minus"), "virtual_slot")))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("placed"))

    def place(state, slot):
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int")
        loads = F.transform(state["loads"], lambda load, i: F.when(i == lightest - 1, load - slot["minus"]).otherwise(load))
        return F.struct(loads.alias("loads"), F.array_append(state["placed"], lightest - 1).alias("placed"))

    row = sizes.agg(order.alias("slots")).select("slots", F.aggregate("slots", start, place)["placed"].alias("placed"))
    return row.select(F.inline(F.arrays_zip(F.col("slots.virtual_slot").alias("virtual_slot"), F.col("placed").alias("shard")))).select(
        F.lit(0).alias("version"), "virtual_slot", "shard")


def rebalanced_map(latest: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version, for ``shards`` shards: shards that hold too much give up slots beyond their fair share.

    With new shards, slots move into those only; without, into old shards with
    room, so that a map whose slots have grown unevenly is evened out.  The
    moved slots and the receivers' rooms are laid end to end, and each slot goes
    where its middle falls.  All other slots stay.
    """
    old = latest.agg(F.max("shard")).first()[0] + 1
    count, first = max(shards, old), old if shards > old else 0
    share = sizes.agg(F.sum("bytes")).first()[0] / count
    of_shard = Window.partitionBy("shard")
    filled = F.sum("bytes").over(of_shard.orderBy(F.desc("bytes"), "virtual_slot"))
    too_much = F.sum("bytes").over(of_shard) > share * (1 + SLACK)
    slots = latest.join(sizes, "virtual_slot").withColumn("moves", too_much & (F.col("bytes") > 0) & (
        filled > F.col("bytes")) & (filled - F.col("bytes") / 2 > share))
    kept = slots.where("NOT moves").groupBy("shard").agg(F.sum("bytes").alias("kept"))
    rooms = latest.sparkSession.range(first, count).select(F.col("id").cast("int").alias("shard")).join(
        kept, "shard", "left").select(F.lit(None).cast("int").alias("virtual_slot"), "shard", (
            share - F.coalesce("kept", F.lit(0))).alias("length")).where("length > 0")
    moved = slots.where("moves").select("virtual_slot", F.lit(None).cast("int").alias("shard"),
                                        F.col("bytes").cast("double").alias("length"))
    # No more rows than slots and shards, both of fixed number.
    kind = Window.partitionBy(F.col("shard").isNull())
    ends = F.sum("length").over(kind.orderBy("virtual_slot", "shard"))
    within = F.when(F.col("shard").isNull(), F.col("length") / 2).otherwise(F.col("length"))
    line = rooms.union(moved).withColumn("at", (ends - within) / F.sum("length").over(kind)).withColumn("line", F.lit(0))
    into = F.last("shard", ignorenulls=True).over(Window.partitionBy("line").orderBy("at", F.col("shard").isNull()))
    targets = line.select("virtual_slot", into.alias("target")).where("virtual_slot IS NOT NULL")
    return slots.join(targets, "virtual_slot", "left").select(
        (F.col("version") + 1).alias("version"), "virtual_slot", F.coalesce("target", "shard").alias("shard"))


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Add a version to the map stored in ``folder``."""
    slot_map.write.mode("append").partitionBy("version").parquet(folder)


def latest_map(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of the map stored in ``folder``."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Shard of each record, and its ``slot`` there, numbered from 0 without gaps.

    Records are numbered within their virtual slot, and each slot starts where
    the ones before it in the shard end.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("n")
    starts = slot_map.join(counts, "virtual_slot").select("virtual_slot", "shard", before.alias("start"))
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return records.withColumn("number", number).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).alias("slot"), "virtual_slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in shards of nearly equal bytes."""
    records = cut_lineage(with_slots(corpus.documents(spark, tables_dir)), "records")
    folder = fresh_dir(spark, "slot-map")
    save_map(first_map(slot_sizes(records)), folder)
    return place(records, latest_map(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
