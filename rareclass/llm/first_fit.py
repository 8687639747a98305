"""Packing tokenised documents into sequences by first-fit decreasing, group by group.

Pieces are dealt at random into groups of a few thousand.  Each group is packed
by itself: longest first, each piece goes into the first sequence with room for
it.  A tournament tree over the sequences' free room finds that sequence in
logarithmic time.  Random groups have nearly the same mix of lengths as the
whole, so the short pieces of each fill its gaps, and groups never wait for one
another.

Where long pieces are so common that gaps stay open, the sequences that hold
least are taken apart and their pieces poured into those gaps, cut where a gap
ends.  So a group never needs more sequences than its tokens fill, and only
documents whose cut saves padding are cut.

Null texts count as empty; every document has at least its end token.  Repeated
rows are packed one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm import corpus
from rareclass.llm.bpe import vocabulary_path
from rareclass.llm.packing import tokenised_pieces
from rareclass.session import cut_lineage

CAPACITY = 2048
#: Pieces packed together.
GROUP = 8192
#: Share of padding in a group above which its emptiest sequences are poured into the gaps of the others.
MOST_PADDING = 0.01

PLACED = ("doc_id long, piece_start long, piece_crc32 long, doc_tokens long, start long, length long, "
          "sequence_id long, offset long")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size and its offset there, the largest first, each in the first bin with room.

    The tournament tree holds at every node the greatest room below it, so
    the first bin with room is found by going left wherever the left half has one.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros((2, len(sizes)), dtype=np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            winner = max(room[2 * node], room[2 * node + 1])
            if room[node] == winner:
                break
            room[node] = winner
    return bins, offsets


def poured(sizes: np.ndarray, bins: np.ndarray, offsets: np.ndarray, capacity: int) -> np.ndarray:
    """Slices (item, start in it, length, bin, offset) after the emptiest bins have been poured into the others' gaps.

    As many bins stay as all sizes fill.  An item of a bin that goes is cut
    wherever the gap that it is poured into ends.
    """
    filled = np.bincount(bins, sizes).astype(np.int64)
    fullest = np.argsort(-filled, kind="stable")
    stay = fullest[:-(-int(sizes.sum()) // capacity)]
    stays = np.isin(bins, stay)
    kept = np.flatnonzero(stays)
    out = [np.stack([kept, 0 * kept, sizes[kept], bins[kept], offsets[kept]], axis=1)]
    # The widest gaps first, so that most items are cut once at most.
    gaps = iter(sorted(((capacity - filled[b], b) for b in stay.tolist()), reverse=True))
    room, into = 0, 0
    slices = []
    for i in np.flatnonzero(~stays).tolist():
        start = 0
        while start < sizes[i]:
            while not room:
                room, into = next(gaps)
            n = min(room, sizes[i] - start)
            slices.append((i, start, n, into, capacity - room))
            start, room = start + n, room - n
    out.append(np.array(slices, dtype=np.int64).reshape(-1, 5))
    return np.concatenate(out)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Places in sequences for ``pieces`` (``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``).

    Returns one row per slice: where it starts in its document, its length,
    its ``sequence_id`` and its ``offset`` there, gapless from 0.  ``piece_start``
    and ``piece_crc32`` name the piece that it is all or a part of.  ``pieces``
    is read twice, so it should be a written table.
    """
    groups = max(1, -(-pieces.count() // group))

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        sizes = rows["length"].to_numpy()
        bins, offsets = first_fit_decreasing(sizes, capacity)
        if (bins.max() + 1) * capacity * (1 - MOST_PADDING) > sizes.sum() + capacity:
            slices = poured(sizes, bins, offsets, capacity)
        else:
            item = np.arange(len(sizes))
            slices = np.stack([item, 0 * item, sizes, bins, offsets], axis=1)
        item, start, length, bins, offsets = slices.T
        of = rows.take(pa.array(item))
        return pa.table({
            "doc_id": of["doc_id"], "piece_start": of["start"], "piece_crc32": of["ids_crc32"],
            "doc_tokens": of["doc_tokens"], "start": of["start"].to_numpy() + start, "length": length,
            "sequence_id": key[0].as_py() * (1 << 32) + bins, "offset": offsets})

    drawn = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit("group")), F.lit(groups)).alias("group")
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", drawn).groupBy("group").applyInArrow(
        place, PLACED)


def with_ids(slices: DataFrame, docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """``slices`` with their ``ids`` (little-endian unsigned 32-bit numbers), encoded from the documents that they need."""
    needed = docs.join(slices.select("doc_id").distinct(), "doc_id", "left_semi")
    pieces = tokenised_pieces(needed, path, capacity, with_ids=True).select(
        "doc_id", F.col("start").alias("piece_start"), F.col("ids_crc32").alias("piece_crc32"), "ids").dropDuplicates(
        ["doc_id", "piece_start", "piece_crc32"])
    part = F.substring("ids", (4 * (F.col("start") - F.col("piece_start")) + 1).cast("int"),
                       (4 * F.col("length")).cast("int"))
    return slices.join(pieces, ["doc_id", "piece_start", "piece_crc32"]).withColumn("ids", part)


def packed_documents(spark: SparkSession, tables_dir: str, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Where each slice of every document goes in sequences of ``capacity`` tokens, and a checksum of its ids."""
    docs, path = corpus.documents(spark, tables_dir), vocabulary_path()
    pieces = cut_lineage(tokenised_pieces(docs, path, capacity), "pieces")
    slices = cut_lineage(pack(pieces, capacity, group), "slices")
    # A slice is a whole piece if it has its start and its length, and then has its checksum.
    piece_length = F.least(F.lit(capacity), F.col("doc_tokens") - F.col("piece_start"))
    whole = slices.where(F.col("length") == piece_length).withColumn("ids_crc32", F.col("piece_crc32"))
    cut = slices.where(F.col("length") < piece_length)
    if not cut.isEmpty():
        parts = with_ids(cut, docs, path, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
        whole = whole.unionByName(parts)
    return whole.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
