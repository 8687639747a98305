"""Hard negatives: for an anchor and a row like it, the rows of other labels that score nearly as high.

Scores are exact integer inner products, found by the method of the Four
Russians.  An anchor's components are taken in groups of eight, and the sums of
all 256 subsets of a group are worked out once.  A candidate's components are
split into bit planes, so that eight bits of a plane are one byte.  That byte
looks up the sum of the anchor's components whose bit is set; looked-up sums are
shifted by their plane and added.

Anchors and candidates meet in blocks: every block of anchors is scored against
every block of candidates, once against rows of the same label and once against
the others.  A block keeps only the first few rows for each anchor, and those
of all blocks are ranked again.

Rows with a null id or label, a null vector, or a null or non-finite component
take no part.  Repeated rows count once; of different rows with one id, the
least by label and vector counts.  A shorter vector, an empty one too, is read
as if zeros followed.  Scores must fit into 64 bits; vectors too large for that
raise an error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareclass.session import cut_lineage

POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Vectors are cut into steps of one part in so many.
STEPS = 256
ANCHOR_BLOCK, CANDIDATE_BLOCK = 2048, 16384
#: Anchors whose tables are held, and candidates scored with them, at once.
ANCHORS_AT_ONCE, CANDIDATES_AT_ONCE = 128, 2048


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components and each byte, the sum of every anchor's components whose bit is set."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """Two's complement bit planes of the candidates' components, eight components to a byte; the last is the sign."""
    top = int(max(candidates.max(initial=0), -candidates.min(initial=0) - 1)).bit_length() + 1
    return np.stack([np.packbits((candidates >> plane & 1).astype(np.uint8), axis=1, bitorder="little")
                     for plane in range(top)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of every candidate (row) with every anchor (column)."""
    total = np.zeros((planes.shape[1], sums.shape[2]), dtype=sums.dtype)
    for plane in range(len(planes) - 1, -1, -1):
        # Adding the planes from the highest down doubles what was added before.
        total *= 2
        found = sums[0][planes[plane, :, 0]]
        for group in range(1, len(sums)):
            found += sums[group][planes[plane, :, group]]
        if plane == len(planes) - 1:
            np.negative(found, out=found)
        total += found
    return total


def first_rows(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of the ``n`` greatest of each column, the greatest first, ties by the earlier row."""
    values = values.T
    n = min(n, values.shape[1])
    # The rows above the n-th value, and the earliest of those equal to it.
    least = np.partition(values, values.shape[1] - n, axis=1)[:, -n, None]
    above, equal = values > least, values == least
    wanted = above | (equal & (equal.cumsum(1) <= n - above.sum(1, keepdims=True)))
    at = np.nonzero(wanted)[1].reshape(-1, n)
    order = np.argsort(-np.take_along_axis(values, at, 1), axis=1, kind="stable")
    at = np.take_along_axis(at, order, 1)
    return at, np.take_along_axis(values, at, 1)


class _Scorer:
    """Scores of one block of candidates, in order of their ids, with any anchors."""

    def __init__(self, anchors: pa.Table, candidates: pa.Table):
        candidates = candidates.sort_by("vec_id")
        self.ids, self.labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        width = max(1, *(int(pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py() or 0)
                         for t in (anchors, candidates)))
        width += -width % 8
        self.anchors, components = (_matrix(t["vector"], width) for t in (anchors, candidates))
        self.planes = bit_planes(components)
        largest = width * int(np.abs(self.anchors).max(initial=1)) << len(self.planes)
        if largest >= 1 << 63:
            raise ValueError("scores of these vectors don't fit into 64 bits")
        self.anchors = self.anchors.astype(np.int32 if largest < 1 << 31 else np.int64)

    def of(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Scores of the candidates (rows) with the anchors (columns) of the given numbers."""
        sums = subset_sums(self.anchors[rows])
        return np.concatenate([scores(sums, self.planes[:, candidates[i:i + CANDIDATES_AT_ONCE]])
                               for i in range(0, len(candidates), CANDIDATES_AT_ONCE)])


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, with zeros behind the shorter ones."""
    sizes = pa.compute.list_value_length(vectors).to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = pa.compute.list_flatten(vectors).to_numpy()
    return out


def _positives(n: int):
    """The first ``n`` rows of a block that have an anchor's label, for each anchor."""
    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [np.zeros((0, 3), dtype=np.int64)]
        if len(anchors) and len(candidates):
            scorer, ids, labels = _Scorer(anchors, candidates), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            for label in np.unique(labels):
                alike = np.flatnonzero(scorer.labels == label)
                same = np.flatnonzero(labels == label)
                for i in range(0, len(same) if len(alike) else 0, ANCHORS_AT_ONCE):
                    rows = same[i:i + ANCHORS_AT_ONCE]
                    found = scorer.of(rows, alike)
                    # One more than asked for, as an anchor meets itself.
                    at, value = first_rows(found, n + 1)
                    out.append(np.stack([np.repeat(ids[rows], at.shape[1]), scorer.ids[alike[at]].ravel(), value.ravel()], 1))
        anchor, other, value = np.concatenate(out).T
        new = anchor != other
        return pa.table({"anchor_id": anchor[new], "positive_id": other[new], "positive_score": value[new].astype(np.int64)})

    return find


def _negatives(n: int, least: int, most: int):
    """For each anchor and positive, the first ``n`` rows of a block with another label and a score in the range."""
    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [np.zeros((0, 5), dtype=np.int64)]
        if len(anchors) and len(candidates):
            scorer, ids, labels = _Scorer(anchors, candidates), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            every, lowest = np.arange(len(scorer.ids)), np.iinfo(scorer.anchors.dtype).min
            positives = anchors["positives"].to_pylist()
            for i in range(0, len(ids), ANCHORS_AT_ONCE):
                rows = np.arange(i, min(i + ANCHORS_AT_ONCE, len(ids)))
                found = scorer.of(rows, every)
                found[scorer.labels[:, None] == labels[rows]] = lowest
                for place in range(max(len(positives[row]) for row in rows)):
                    known = np.array([k for k, row in enumerate(rows) if place < len(positives[row])])
                    of = [positives[rows[k]][place] for k in known]
                    score = np.array([p["positive_score"] for p in of])
                    highest = np.maximum(score * most // 100, lowest)
                    part = found[:, known]
                    at, value = first_rows(np.where(part <= highest, part, lowest), n)
                    value = value.astype(np.int64)
                    row, column = np.nonzero((value > lowest) & (100 * value >= least * score[:, None]))
                    out.append(np.stack([ids[rows[known[row]]], np.array([p["positive_id"] for p in of])[row],
                                         scorer.ids[at[row, column]], score[row], value[row, column]], 1))
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table(dict(zip(names, np.concatenate(out).T)))

    return find


def _first(rows: DataFrame, n: int, keys: list[str], score: str, other: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST_PERCENT, most: int = MOST_PERCENT) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) for which ``is_anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores.  For each of them, the ``negatives`` highest-scoring rows
    of other labels count whose score is between ``least`` and ``most`` per cent
    of the positive's.  Ties go to the smaller ``vec_id``.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    rows = cut_lineage(
        usable.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), steps.alias("vector")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    anchors = rows.where(is_anchor)
    anchor_blocks, candidate_blocks = (
        max(1, -(-table.count() // size)) for table, size in ((anchors, ANCHOR_BLOCK), (rows, CANDIDATE_BLOCK)))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """``table`` in ``blocks``, once for every block of the other side."""
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy(
            F.col("anchor_block").cast("int").alias("a"), F.col("candidate_block").cast("int").alias("c"))

    candidates = dealt(rows, "candidate_block", candidate_blocks, "anchor_block", anchor_blocks)
    alike = dealt(anchors, "anchor_block", anchor_blocks, "candidate_block", candidate_blocks).cogroup(
        candidates).applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _first(alike, positives, ["anchor_id"], "positive_score", "positive_id").groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = cut_lineage(anchors.join(best.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors")
    found = dealt(known, "anchor_block", anchor_blocks, "candidate_block", candidate_blocks).cogroup(
        candidates).applyInArrow(_negatives(negatives, least, most), "anchor_id long, positive_id long, "
                                 "negative_id long, positive_score long, negative_score long")
    return _first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score",
        "negative_score")
