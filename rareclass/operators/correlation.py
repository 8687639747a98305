"""Pearson correlation of many columns in one pass.

All pairs are computed by one aggregation (``covar_samp`` per pair and
``stddev_samp`` per column, merged across partitions with numerically stable
co-moment updates), so the table is scanned once however many columns there are.  A
constant column, known by equal extremes (its merged deviation may be tiny but
not 0), has NULL correlations off the diagonal, and the diagonal is 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.rounding import round_half_away
from rareclass.functions.text import norm


def frequency_codes(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace categorical columns by frequency codes of their normalised values.

    ``columns`` maps an input column to its output name.  Codes run 0..n-1 by
    falling count, ties by ascending value; NULL and unseen values get n.  One
    multi-column indexer fit counts all columns in a single aggregation, and
    its transform is a lookup inside each task, with no join or shuffle.  Only
    the code lists reach the Spark driver, as with any fitted indexer.
    """
    normed_names = [f"_norm_{i}" for i in range(len(columns))]
    normed = df.select("*", *[norm(src).alias(n) for src, n in zip(columns, normed_names)])
    indexer = StringIndexer(inputCols=normed_names, outputCols=list(columns.values()),
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    return indexer.fit(normed).transform(normed).drop(*normed_names)


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ordered pair ``(col_a, col_b)`` with their Pearson correlation.

    Each unordered pair is aggregated once and reported in both orders, so the
    result is exactly symmetric.
    """
    cols = [F.col(c).cast("double").alias(c) for c in columns]
    base = df.select(*cols)
    # A constant column has no deviation here.
    aggs, names = [F.when(F.min(c) < F.max(c), F.stddev_samp(c)).alias(f"deviation_{c}") for c in columns], {}
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            name = f"p{len(aggs)}"
            aggs.append(F.covar_samp(a, b).alias(name))
            names[(a, b)] = names[(b, a)] = name
    wide = base.agg(*aggs)
    entries = []
    for a in columns:
        for b in columns:
            value = F.lit(1.0) if a == b else F.try_divide(
                names[(a, b)], F.col(f"deviation_{a}") * F.col(f"deviation_{b}"))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    value.cast("double").alias("corr")))
    return wide.select(F.inline(F.array(*entries)))


def correlation_table(pairs: DataFrame, columns: Sequence[str], scale: int | None = 2) -> DataFrame:
    """Lay correlation pairs out wide: one row per ``col_a`` (named ``feature``)
    in the given order, one column per ``col_b``, optionally rounded."""
    value = F.first("corr")
    wide = pairs.groupBy("col_a").pivot("col_b", list(columns)).agg(value)
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("col_a"))
    out = [F.col("col_a").alias("feature")]
    for c in columns:
        v = F.col(f"`{c}`")
        out.append((round_half_away(v, scale) if scale is not None else v).cast("double").alias(c))
    return wide.orderBy(order).select(*out)
