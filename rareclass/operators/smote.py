"""SMOTE oversampling (Chawla, Bowyer, Hall and Kegelmeyer, JAIR 16, 2002).

Each minority seed with at least one neighbour yields ``n`` synthetic rows.
Row ``sample_no`` of seed ``id`` picks one of the seed's ``k'`` listed
neighbours uniformly and a gap ``u`` uniformly in [0, 1), and lies at
``x + u * (neighbour - x)``; one gap serves every feature.  Both draws come
from hashes of ``(id, sample_no)`` and a seed, so reruns and repartitioned
plans give identical rows.

Category codes are interpolated like any other feature, as in the original
workflow, and rounded later; the distance is unscaled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.draws import hash32, unit_draw
from rareclass.functions.rounding import round_half_away


def smote_samples(knn: DataFrame, features: Sequence[str], n: int = 10, seed: int = 0,
                  key: str = "id", label: str = "stroke", positive: int = 1) -> DataFrame:
    """Synthetic rows from a neighbour table carrying both seeds' features.

    ``knn`` holds ``id, block, rank, neighbor_id`` with ``a_<f>`` (the seed's
    features) and ``b_<f>`` (the neighbour's).  Neighbours are gathered per
    (block, id), at most k of them, which the block partitioning of the
    neighbour search already satisfies, so sampling adds no shuffle.
    """
    listed = knn.groupBy("block", key).agg(
        *[F.first(f"a_{f}").alias(f"x_{f}") for f in features],
        F.sort_array(F.collect_list(F.struct(
            "rank", "neighbor_id", *[F.col(f"b_{f}").alias(f"n_{f}") for f in features]
        ))).alias("nbs"),
    )
    draws = listed.select(
        key, "block", "nbs", *[f"x_{f}" for f in features],
        F.explode(F.sequence(F.lit(1), F.lit(n))).alias("sample_no"),
    )
    pick = F.element_at(
        F.col("nbs"), (F.lit(1) + F.pmod(hash32("nb", seed, key, "sample_no"), F.size("nbs"))).cast("int")
    )
    gap = unit_draw("gap", seed, key, "sample_no")
    chosen = draws.select(key, "sample_no", "block", pick.alias("nb"), gap.alias("gap"),
                          *[f"x_{f}" for f in features])
    return chosen.select(
        key, F.col("sample_no").cast("int").alias("sample_no"), "block",
        F.col("nb.neighbor_id").alias("neighbor_id"), "gap",
        F.lit(positive).cast("int").alias(label),
        *[(F.col(f"x_{f}") + F.col("gap") * (F.col(f"nb.n_{f}") - F.col(f"x_{f}"))).alias(f)
          for f in features],
    )


def rebalance(clean: DataFrame, samples: DataFrame, scales: dict, key: str = "id",
              label: str = "stroke") -> DataFrame:
    """All cleaned rows unchanged (``sample_no`` 0, sign ``O``) plus the
    synthetic rows rounded half away from zero (sign ``N``).

    Columns keep the metadata of the cleaned table, by which trees know the
    category codes among them.
    """
    features = list(scales)
    originals = clean.select(
        key, F.lit(0).alias("sample_no"), F.col(label).cast("int").alias(label),
        *[F.col(f).cast("double").alias(f) for f in features], F.lit("O").alias("sign"),
    )
    synthetic = samples.select(
        key, "sample_no", F.col(label).cast("int").alias(label),
        *[round_half_away(f, scales[f]).alias(f) for f in features], F.lit("N").alias("sign"),
    )
    both = originals.unionByName(synthetic)
    for f in features:
        both = both.withMetadata(f, clean.schema[f].metadata)
    return both


def provenance_counts(rebalanced: DataFrame, label: str = "stroke") -> DataFrame:
    """Rows by class and provenance sign."""
    return rebalanced.groupBy(label, "sign").agg(F.count(F.lit(1)).alias("rows"))


def row_counts(rebalanced: DataFrame, label: str = "stroke", positive: int = 1) -> DataFrame:
    """Total rows and synthetic minority rows, in one row."""
    return rebalanced.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when((F.col("sign") == "N") & (F.col(label) == positive), 1)).alias("synthetic_rows"),
    )
