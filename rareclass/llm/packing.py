"""Packing tokenised documents into sequences of fixed capacity.

Only the histogram of lengths decides how documents combine, so the plan has a
bounded size whatever the corpus.  Patterns of up to three lengths that fill a
sequence are enumerated on a coarse grid, non-negative least squares finds how
often each should repeat to use the histogram up, and whole repeats are filled
with real lengths, the last of them the longest that still fits.  What is left
goes by best fit into the gaps and into new sequences.

The plan says which documents of a length, by number, go where.  Documents are
numbered within their length and look their place up in the plan.

Null texts count as empty; every document has at least its end token.  Repeated
rows are packed one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareclass.llm import corpus
from rareclass.llm.bpe import TextEncoder, vocabulary_path
from rareclass.session import cut_lineage

CAPACITY = 4096
END_TOKEN = 1
#: Cells of the length grids on which patterns are enumerated; the plan with the fewest sequences counts.
GRIDS = (32, 64, 128)
#: Documents of one length are numbered in so many parts at once.
PARTS = 256


def patterns(grid: int) -> np.ndarray:
    """Counts of each grid length (columns 0 to grid) in every pattern of one to three lengths that add up to ``grid``."""
    rows = [(a, b, grid - a - b) for a in range(grid // 3, grid + 1) for b in range(grid - a + 1)
            if a >= b >= grid - a - b]
    counts = np.zeros((len(rows), grid + 1))
    for i, row in enumerate(rows):
        for length in row:
            counts[i, length] += length > 0
    return counts


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that brings ``a @ x`` closest to ``b``, by the active-set method."""
    gram, target = a.T @ a, a.T @ b
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(np.abs(target).max(initial=0.0), 1e-300)
    for _ in range(3 * a.shape[1]):
        gradient = np.where(active, -np.inf, target - gram @ x)
        best = int(gradient.argmax())
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while active.any():
            on = np.flatnonzero(active)
            solved = np.linalg.lstsq(gram[np.ix_(on, on)], target[on], rcond=None)[0]
            low = solved <= 0
            if not low.any():
                x[on] = solved
                break
            step = (x[on][low] / (x[on][low] - solved[low] + 1e-300)).min()
            x[on] += step * (solved - x[on])
            active[on[low & (x[on] <= 1e-12)]] = False
            x[~active] = 0.0
    return x


class _Plan:
    """Runs of equal placements: documents ``first .. first+n-1`` of a length go, one each, into
    sequences ``sequence .. sequence+n-1`` at ``offset``."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(histogram)
        self.used = dict.fromkeys(histogram, 0)
        self.lengths = sorted(histogram)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.gaps: dict[int, list[tuple[int, int]]] = {}
        self.gap_sizes: list[int] = []

    def longest(self, room: int) -> int:
        """The longest length up to ``room`` of which documents are left; 0 if there is none."""
        while (at := bisect_left(self.lengths, room + 1)) and not self.left[self.lengths[at - 1]]:
            del self.lengths[at - 1]
        return self.lengths[at - 1] if at else 0

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.used[length], n, sequence, offset))
        self.used[length] += n
        self.left[length] -= n

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def keep_gap(self, room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in self.gaps:
                self.gaps[room] = []
                insort(self.gap_sizes, room)
            self.gaps[room].append((sequence, n))

    def best_fit(self) -> None:
        """Place all that is left, the longest first, where it leaves the smallest gap."""
        while length := self.longest(self.capacity):
            at = bisect_left(self.gap_sizes, length)
            if at == len(self.gap_sizes):
                fit = self.capacity // length
                n = -(-self.left[length] // fit)
                self.keep_gap(self.capacity, self.open(n), n)
                continue
            room = self.gap_sizes[at]
            sequence, n = self.gaps[room].pop()
            if not self.gaps[room]:
                del self.gaps[room], self.gap_sizes[at]
            used = min(n, self.left[length])
            self.keep_gap(room, sequence + used, n - used)
            self.place(length, used, sequence, self.capacity - room)
            self.keep_gap(room - length, sequence, used)


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the documents of each length go: rows of (length, first, n, sequence, offset)."""
    best = min((_planned(histogram, capacity, min(grid, capacity)) for grid in GRIDS), key=lambda p: p.sequences)
    return np.array(best.runs, dtype=np.int64).reshape(-1, 5)


def _planned(histogram: dict[int, int], capacity: int, grid: int) -> _Plan:
    unit = capacity / grid
    cell_of = {length: int(np.ceil(length / unit)) for length in histogram}
    wanted = np.zeros(grid + 1)
    for length, n in histogram.items():
        wanted[cell_of[length]] += n
    out = _Plan(histogram, capacity)
    if wanted.sum():
        made = patterns(grid)
        repeats = non_negative_least_squares(made.T / wanted.max(), wanted / wanted.max())
        for i in np.argsort(-repeats, kind="stable").tolist():
            _repeat(out, np.repeat(np.arange(grid + 1), made[i].astype(int))[::-1].tolist(), int(repeats[i]), unit)
    out.best_fit()
    return out


def _repeat(out: _Plan, cells: list[int], times: int, unit: float) -> None:
    """Fill ``times`` sequences with lengths from the given cells; the last length is the longest that fits."""
    while times > 0:
        lengths, room = [], out.capacity
        for k, cell in enumerate(cells):
            last = k == len(cells) - 1
            length = out.longest(room if last else min(room, int(cell * unit)))
            if length <= (cell - 1) * unit:
                return
            lengths.append(length)
            room -= length
        n = min(times, *(out.left[x] // lengths.count(x) for x in lengths))
        if n == 0:
            return
        first, offset = out.open(n), 0
        for length in lengths:
            out.place(length, n, first, offset)
            offset += length
        out.keep_gap(room, first, n)
        times -= n


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and an ``offset`` there, by its ``length``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    its other columns stay.  Sequences are gapless from offset 0.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).alias("_part")
    pieces = pieces.select("*", part)
    sizes = pieces.groupBy("length", "_part").agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros((capacity + 1, PARTS), dtype=np.int64)
    counts[sizes["length"].to_numpy(), sizes["_part"].to_numpy()] = sizes["n"].to_numpy()
    before = counts.cumsum(1) - counts
    histogram = {length: n for length, n in enumerate(counts.sum(1).tolist()) if n}
    runs = plan(histogram, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    starts = runs[:, 0] * 2.0 ** 40 + runs[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, part: pa.Array, number: pa.Array) -> pa.Array:
        length, part, number = (x.to_numpy(zero_copy_only=False) for x in (length, part, number))
        number = before[length, part] + number - 1
        run = runs[np.searchsorted(starts, length * 2.0 ** 40 + number, side="right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 3] + number - run[:, 1]), pa.array(run[:, 4])], names=["sequence_id", "offset"])

    kept = [c for c in pieces.columns if c != "_part"]
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")).cast("long")
    return pieces.withColumn("_number", number).select(
        *kept, place("length", "_part", "_number").alias("_place")).select(*kept, "_place.*")


def tokenised_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Documents as ids with an end token, cut into pieces only where they exceed the capacity.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and
    ``doc_tokens`` (ids of the whole document), and with ``with_ids`` the ids
    themselves as little-endian 32-bit numbers.
    """
    fields = "piece int, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids

    @F.arrow_udf(f"array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                   ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]
                                  + [("ids", pa.binary())] * with_ids))
        end, encoder = END_TOKEN.to_bytes(4, "little"), TextEncoder(path)
        for batch in batches:
            rows = []
            for ids in encoder.encoded(batch.to_pylist()):
                ids += end
                pieces = [ids[i:i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                rows.append([{"piece": k, "start": k * capacity, "length": len(x) // 4, "ids_crc32": zlib.crc32(x),
                              "doc_tokens": len(ids) // 4}
                             | ({"ids": x} if with_ids else {}) for k, x in enumerate(pieces)])
            yield pa.array(rows, kind)

    return docs.select("doc_id", F.inline(cut("text")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes in the packed sequences."""
    pieces = tokenised_pieces(corpus.documents(spark, tables_dir), vocabulary_path()).drop("doc_tokens")
    return pack(cut_lineage(pieces, "pieces"))


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: one row each with its ``ids`` (little-endian unsigned 32-bit
    numbers), its ``length``, and the ``doc_ids`` and ``offsets`` of the pieces it holds, in order."""
    held = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(held.alias("held"), F.sum("length").alias("length")).select(
        "sequence_id", "length", F.col("held.doc_id").alias("doc_ids"), F.col("held.offset").alias("offsets"),
        F.aggregate("held.ids", F.lit(b""), lambda ids, x: F.concat(ids, x)).alias("ids"))


def pack_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed sequences of token ids that hold every document."""
    pieces = tokenised_pieces(docs, vocabulary_path(), with_ids=True).drop("doc_tokens")
    return sequences(pack(cut_lineage(pieces, "pieces")))
