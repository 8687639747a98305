"""Choosing features by what each tells about the label beside the others.

Numbers are cut into bins by Fayyad and Irani's method (IJCAI 1993): the cut with
the least class entropy is taken, and kept if it shortens the description of the
labels; both sides are cut again.  Running counts over the distinct values give the
class counts on both sides of every possible cut, so all open intervals of all
columns are searched at once by one grouped minimum.  Only intervals and cuts
reach the Spark driver.

Features are then ranked by conditional mutual information, from one count of the
bins of every pair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.operators.ranks import running_counts

#: Entropies and scores are compared after rounding to so many decimal places.
PLACES = 12


def _entropy(zeros: float, ones: float) -> float:
    n = zeros + ones
    return -sum(k / n * log2(k / n) for k in (zeros, ones) if k)


def worth_cutting(left: tuple[int, int], right: tuple[int, int]) -> bool:
    """Whether a cut into class counts ``left`` and ``right`` pays for its own description."""
    whole = (left[0] + right[0], left[1] + right[1])
    n, parts = sum(whole), (whole, left, right)
    entropies, classes = [_entropy(*p) for p in parts], [sum(k > 0 for k in p) for p in parts]
    gain = entropies[0] - sum(left) / n * entropies[1] - sum(right) / n * entropies[2]
    delta = log2(3 ** classes[0] - 2) - sum(s * k * e for s, k, e in zip((1, -1, -1), classes, entropies))
    return gain > (log2(n - 1) + delta) / n


def description_length_cuts(df: DataFrame, columns: Sequence[str], label: str = "stroke") -> dict[str, list[float]]:
    """The accepted cuts of each numeric column, ascending; values up to and with a cut lie below it.

    A cut is the greatest value below it, so any increasing function of a column
    gives the same bins.  NULL and NaN take no part.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    ones = F.count(F.when(F.col(label) == 1, 1)).alias("ones")
    values = df.select(label, F.inline(entries)).where("value IS NOT NULL AND NOT isnan(value)").groupBy(
        "column_name", "value").agg(F.count("*").alias("n"), ones)
    counts = running_counts(values, ["n", "ones"])
    ends = counts.groupBy("column_name").agg(F.max("upto_n").alias("n"), F.max("upto_ones").alias("ones"))
    # An interval is the running counts before its first and with its last value.
    opened = [(r.column_name, 0, 0, r.n, r.ones) for r in ends.collect()]
    cuts: dict[str, list[float]] = {c: [] for c in columns}
    while opened:
        found = _best_cuts(counts, opened).collect()
        opened = []
        for r in found:
            left = (r.n - r.from_n - (r.ones - r.from_ones), r.ones - r.from_ones)
            right = (r.to_n - r.n - (r.to_ones - r.ones), r.to_ones - r.ones)
            if worth_cutting(left, right):
                cuts[r.column_name].append(r.value)
                opened += [(r.column_name, r.from_n, r.from_ones, r.n, r.ones), (r.column_name, r.n, r.ones, r.to_n, r.to_ones)]
    return {c: sorted(found) for c, found in cuts.items()}


def _best_cuts(counts: DataFrame, opened: list[tuple]) -> DataFrame:
    """For each interval the value behind which a cut leaves the least class entropy, ties to the lowest value."""
    intervals = counts.sparkSession.createDataFrame(
        opened, "column_name string, from_n long, from_ones long, to_n long, to_ones long")
    inside = counts.join(F.broadcast(intervals), "column_name").where("upto_n > from_n AND upto_n < to_n")

    def bits(n: Column, ones: Column) -> Column:
        """Entropy of a side times its rows."""
        return sum((F.when(k > 0, -k * F.log2(k / n)).otherwise(0.0) for k in (ones, n - ones)), F.lit(0.0))

    n, ones = F.col("upto_n"), F.col("upto_ones")
    left = bits(n - F.col("from_n"), ones - F.col("from_ones"))
    right = bits(F.col("to_n") - n, F.col("to_ones") - ones)
    entropy = F.round((left + right) / (F.col("to_n") - F.col("from_n")), PLACES)
    best = F.min(F.struct(entropy.alias("entropy"), "value", n.alias("n"), ones.alias("ones"))).alias("best")
    return inside.groupBy(*intervals.columns).agg(best).select(*intervals.columns, "best.value", "best.n", "best.ones")


def binned(c: str, cuts: Sequence[float]) -> Column:
    """The number of cuts below a value, as text; NULL and NaN are a bin of their own."""
    value = F.col(c).cast("double")
    above = sum((F.when(value > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    return F.when(value.isNull() | F.isnan(value), "missing").otherwise(above.cast("string"))


def _information(counts: np.ndarray) -> float:
    """Mutual information in bits of the first two axes, given the third."""
    p = counts / max(counts.sum(), 1)
    xz, yz, z = p.sum(1, keepdims=True), p.sum(0, keepdims=True), p.sum((0, 1), keepdims=True)
    some = p > 0
    return float((p[some] * np.log2((p * z)[some] / (xz * yz)[some])).sum())


def pair_counts(df: DataFrame, columns: Sequence[str], label: str = "stroke") -> dict[tuple[str, str], np.ndarray]:
    """Rows of every pair of bins and label (0 or 1), for all pairs of the text columns, in one pass."""
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
                      for a, b in combinations(columns, 2)])
    found: dict[tuple[str, str], list] = {}
    for r in df.select(label, F.inline(pairs)).groupBy("a", "b", "x", "y", label).count().collect():
        found.setdefault((r["a"], r["b"]), []).append((r["x"], r["y"], r[label], r["count"]))
    out = {}
    for pair, rows in found.items():
        x, y = ({v: i for i, v in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
        table = np.zeros((len(x), len(y), 2))
        for a, b, c, n in rows:
            table[x[a], y[b], c] = n
        out[pair], out[pair[::-1]] = table, table.transpose(1, 0, 2)
    return out


def ranked_features(counts: Mapping[tuple[str, str], np.ndarray], columns: Sequence[str]) -> list[tuple[str, int, int, float, float]]:
    """Name, rank, bins, relevance and score of every column, the most telling first.

    Relevance is the mutual information with the label.  After the first, a
    column's score is the mean of what it tells given each column before it.
    Ties go by name.  Without rows, all figures are 0.
    """
    if not counts:
        return [(c, k, 0, 0.0, 0.0) for k, c in enumerate(sorted(columns), 1)]
    other = {c: next(d for d in columns if d != c) for c in columns}
    alone = {c: counts[c, other[c]].sum(1) for c in columns}            # bins by label
    relevance = {c: _information(table[:, :, None]) for c, table in alone.items()}
    given = {(a, b): _information(table.transpose(0, 2, 1)) for (a, b), table in counts.items()}
    out: list[tuple] = []
    left = sorted(columns)
    while left:
        scores = {c: sum(given[c, r[0]] for r in out) / len(out) if out else relevance[c] for c in left}
        best = min(left, key=lambda c: (-round(scores[c], PLACES), c))
        out.append((best, len(out) + 1, len(alone[best]), relevance[best], scores[best]))
        left.remove(best)
    return out
