"""Nearest-neighbour search among minority seeds, by squared Euclidean distance.

Three searches share one distance (unscaled, summed over the features in a
fixed order) and one ranking (distance rounded to 6 places, then the smaller
neighbour id).  A neighbour is never the seed itself nor a seed at distance 0.

* ``knn_within_blocks``: seeds are dealt into blocks by a hash of their id and
  neighbours are sought inside the block, an equi-join on the block bounding
  the pairs to about ``block_size`` per seed.  This is the search SMOTE uses.
* ``knn_exact``: the exact neighbours over all seeds, without forming all
  pairs.  Seeds sharing one vector share one neighbour list, so the search
  runs over distinct vectors.  A first pass sorts vectors along a Z-order
  curve and compares each with the vectors of its chunk, which bounds the
  distance of its k-th neighbour; a range join on a grid then fetches only
  the vectors inside that bound.
* ``knn_approx``: the chunk pass alone, over two Z-orders shifted by half a
  cell, which finds most exact neighbours at a fraction of the cost.

Tables of seeds and vectors are small as files and large in memory, so Spark
would broadcast them through its driver.  They are joined with a ``merge`` hint.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.draws import hash32
from rareclass.session import cut_lineage

RANK_PLACES = 6
_IDX_MASK = (1 << 33) - 1


def minority_seeds(clean: DataFrame, features: Sequence[str], label: str = "stroke",
                   positive: int = 1, key: str = "id") -> DataFrame:
    """Rows of the positive class with every feature present."""
    cond = F.col(label) == positive
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return clean.where(cond).select(key, *features)


def block_count(m: int, block_size: int = 1000) -> int:
    """Number of blocks for ``m`` seeds: ceil(m / block_size), at least 1."""
    return max(1, math.ceil(m / block_size))


def assign_blocks(seeds: DataFrame, blocks: int, seed: int = 0, key: str = "id") -> DataFrame:
    """Add ``block`` in 0..blocks-1 from a hash of the id and a seed: independent
    of feature values, row order and partitioning, and balanced."""
    return seeds.withColumn("block", F.pmod(hash32("block", seed, key), F.lit(blocks)).cast("int"))


def sqdist(features: Sequence[str], left: str = "a", right: str = "b") -> Column:
    """Squared Euclidean distance between prefixed feature columns, summed in order."""
    total = None
    for f in features:
        d = F.col(f"{left}_{f}") - F.col(f"{right}_{f}")
        total = d * d if total is None else total + d * d
    return total


def _prefixed(df: DataFrame, prefix: str, keep: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in keep])


def neighbor_pairs(blocked: DataFrame, features: Sequence[str], key: str = "id",
                   reach: DataFrame | None = None) -> DataFrame:
    """Ordered pairs of seeds sharing a block at positive distance.

    The equi-join on ``block`` leaves the output hash partitioned by block,
    which later per-seed steps reuse.  Carries both seeds' features as
    ``a_<f>`` and ``b_<f>``.  With ``reach``, a distance per block and seed,
    only pairs within it are formed.
    """
    cols = [key, "block", *features]
    a = _prefixed(blocked, "a", cols)
    if reach is not None:
        a = a.join(_prefixed(reach, "a", [key, "block", "reach"]).hint("merge"), [f"a_{key}", "a_block"])
    b = _prefixed(blocked, "b", cols).hint("merge")
    pairs = a.join(b, (F.col("a_block") == F.col("b_block")) & (F.col(f"a_{key}") != F.col(f"b_{key}")))
    within = F.lit(True) if reach is None else F.col("sqdist") <= F.col("a_reach")
    return (
        pairs.withColumn("sqdist", sqdist(features))
        .where((F.col("sqdist") > 0) & within).drop("a_reach")
        .withColumnRenamed(f"a_{key}", key).withColumnRenamed(f"b_{key}", "neighbor_id")
        .withColumnRenamed("a_block", "block").drop("b_block")
    )


def _reach(pairs: DataFrame, keys: Sequence[str], other: str, k: int) -> DataFrame:
    """Per ``keys``: ``reach``, a distance that at least the k nearest of their ``pairs`` don't exceed.

    The others are dealt into parts, and the k-th smallest of the parts' least
    distances is taken.  With three parts per neighbour, hardly more than k
    pairs lie within it, and no pair is sorted or kept to find it.  It is NaN,
    which Spark orders above every number, if fewer than k parts have a pair.
    """
    parts = 3 * k
    part = F.pmod(F.hash(other), F.lit(parts))
    least = [F.min(F.when(F.col("part") == i, F.col("sqdist"))) for i in range(parts)]
    kth = F.element_at(F.array_sort(F.array(*least)), k)
    return pairs.withColumn("part", part).groupBy(*keys).agg(
        (F.coalesce(kth, F.lit(float("nan"))) + F.lit(2 * 10.0 ** -RANK_PLACES)).alias("reach"))


def _rank_order(dist: str = "sqdist", other: str = "neighbor_id") -> list[Column]:
    return [F.round(F.col(dist), RANK_PLACES), F.col(other)]


def knn_within_blocks(blocked: DataFrame, features: Sequence[str], k: int = 5,
                      key: str = "id") -> DataFrame:
    """Top ``k`` neighbours of every seed inside its block.

    Rows: ``id, block, rank, neighbor_id, sqdist`` plus both seeds' features.
    A first pass over the pairs finds how far each seed's k nearest can be, so
    only the few pairs within that distance are sorted, not the whole block.
    The window is partitioned by (block, id), which the block-partitioned
    pairs already satisfy, so it adds no shuffle.
    """
    reach = _reach(neighbor_pairs(blocked, features, key), ["block", key], "neighbor_id", k)
    pairs = neighbor_pairs(blocked, features, key, reach)
    w = Window.partitionBy("block", key).orderBy(*_rank_order())
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# ---------------------------------------------------------------------------
# Exact and approximate search over distinct vectors.
# ---------------------------------------------------------------------------

def _vector(features: Sequence[str]) -> Column:
    return F.struct(*[F.col(f).cast("double").alias(f) for f in features])


def distinct_vectors(seeds: DataFrame, features: Sequence[str], k: int,
                     key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Distinct feature vectors, and up to ``k`` smallest ids of each.

    A vector repeated by a third of all seeds is reduced before the shuffle by
    the partial window group limit, so no task receives the whole group.
    """
    with_vec = seeds.select(F.col(key).alias("nid"), _vector(features).alias("vec"))
    w = Window.partitionBy("vec").orderBy("nid")
    smallest_ids = with_vec.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).drop("r")
    vectors = smallest_ids.select("vec").distinct()
    return vectors, smallest_ids


def _zorder_key(vec: Column, features: Sequence[str], lows: dict, scale: float, shift: float,
                bits: int = 10) -> Column:
    """Interleave ``bits`` bits of each quantised coordinate into one long.

    All coordinates share one scale, so Z-order neighbourhoods follow the
    unscaled Euclidean geometry of the distance.
    """
    top = (1 << bits) - 1
    qs = []
    for f in features:
        q = F.floor((vec[f] - F.lit(lows[f])) / F.lit(scale) + F.lit(shift)).cast("long")
        qs.append(F.least(F.greatest(q, F.lit(0)), F.lit(top)))
    z = F.lit(0).cast("long")
    d = len(features)
    for b in range(bits):
        for i, q in enumerate(qs):
            z = z + F.shiftleft(F.shiftright(q, b).bitwiseAND(F.lit(1)), b * d + i)
    return z


def _bounds(vectors: DataFrame, features: Sequence[str]) -> tuple[int, dict, dict]:
    """Number of distinct vectors and per-feature minimum and maximum, in one pass."""
    aggs = [x for f in features for x in (F.min(F.col("vec")[f]).alias(f"lo_{f}"),
                                           F.max(F.col("vec")[f]).alias(f"hi_{f}"))]
    row = vectors.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    if not row["n"]:
        return 0, {}, {}
    return (int(row["n"]), {f: float(row[f"lo_{f}"]) for f in features},
            {f: float(row[f"hi_{f}"]) for f in features})


def zorder_chunks(vectors: DataFrame, features: Sequence[str], lows: dict, highs: dict,
                  chunk_size: int, shift: float, n_vectors: int) -> DataFrame:
    """Assign each distinct vector to a chunk of about ``chunk_size`` vectors
    that are close along a Z-order curve.

    Coordinates are quantised to 512 levels of one common scale and moved by
    ``shift`` times the data span before interleaving, so curves with
    different shifts cut space at different places.

    Vectors are range partitioned by Z-order key, sorted inside each
    partition, and cut into consecutive runs; the last run of a partition
    takes the remainder, so every chunk of a partition with at least
    ``chunk_size`` vectors has at least ``chunk_size`` members.
    """
    span = max(max(highs[f] - lows[f] for f in features), 1e-9)
    cells = 1 << 9
    scale = span / (cells - 1)
    # Enough range partitions to spread the sort, never more than the
    # session's shuffle width; chunks are cut inside each partition.
    width = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(n_vectors // (4 * chunk_size), width))
    keyed = vectors.withColumn("z", _zorder_key(F.col("vec"), features, lows, scale, shift * (cells - 1)))
    ordered = (
        keyed.repartitionByRange(parts, "z").sortWithinPartitions("z", "vec")
        .withColumn("part", F.spark_partition_id())
        .withColumn("idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_IDX_MASK)))
    )
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("part_size"))
    # ``sizes`` has one row per partition, a proven small bound, so it is broadcast.
    chunked = ordered.join(F.broadcast(sizes), "part").withColumn(
        "chunk_no",
        F.least(F.floor(F.col("idx") / chunk_size),
                F.greatest(F.floor(F.col("part_size") / chunk_size) - 1, F.lit(0))).cast("long"),
    )
    # Range bounds come from sampling and positions from row order, so the
    # assignment is checkpointed: both sides of a self-join must see one copy.
    return cut_lineage(chunked.select("vec", F.concat_ws(":", "part", "chunk_no").alias("chunk")))


def _vector_pairs(left: DataFrame, right: DataFrame, on: list[str], features: Sequence[str]) -> DataFrame:
    a = left.select(*on, F.col("vec").alias("a_vec"))
    b = right.select(*on, F.col("vec").alias("b_vec"))
    joined = a.join(b.hint("merge"), on).where(F.col("a_vec") != F.col("b_vec"))
    total = None
    for f in features:
        d = F.col("a_vec")[f] - F.col("b_vec")[f]
        total = d * d if total is None else total + d * d
    return joined.select("a_vec", "b_vec", total.alias("sqdist"))


def _top_vectors_with_ties(pairs: DataFrame, k: int) -> DataFrame:
    """Per ``a_vec``: the ``b_vec`` whose rounded distance is within the k smallest, ties kept."""
    w = Window.partitionBy("a_vec").orderBy(F.round("sqdist", RANK_PLACES))
    return pairs.withColumn("vr", F.rank().over(w)).where(F.col("vr") <= k).drop("vr")


def _expand_to_ids(vector_knn: DataFrame, seeds_vec: DataFrame, smallest_ids: DataFrame,
                   k: int, key: str) -> DataFrame:
    """Turn neighbour vectors into neighbour ids and fan the lists out to every
    seed of each vector."""
    cand = vector_knn.join(smallest_ids.withColumnRenamed("vec", "b_vec").hint("merge"), "b_vec")
    w = Window.partitionBy("a_vec").orderBy(*_rank_order("sqdist", "nid"))
    per_vec = (
        cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select("a_vec", "rank", F.col("nid").alias("neighbor_id"), "sqdist")
    )
    return (
        seeds_vec.withColumnRenamed("vec", "a_vec").join(per_vec.hint("merge"), "a_vec")
        .select(F.col("sid").alias(key), "rank", "neighbor_id", "sqdist")
    )


def _distances(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    total = None
    for f in features:
        d = F.col("a_vec")[f] - F.col("b_vec")[f]
        total = d * d if total is None else total + d * d
    return pairs.select("a_vec", "b_vec", total.alias("sqdist"))


def knn_approx(seeds: DataFrame, features: Sequence[str], k: int = 5, chunk_size: int = 128,
               shifts: Sequence[float] = (0.0, 1 / 3, 2 / 3), key: str = "id") -> DataFrame:
    """Approximate k nearest neighbours over all seeds.

    Each distinct vector is compared with the vectors of its chunk along
    several Z-orders, shifted by fractions of the data span, and the closest
    are kept; one refinement pass then also tries the neighbours of its
    neighbours (at most k * k candidates per vector).  Every seed with a
    neighbour gets min(k, available) rows, each at its true distance.
    """
    vectors, smallest_ids = distinct_vectors(seeds, features, k, key)
    n_vectors, lows, highs = _bounds(vectors, features)
    seeds_vec = seeds.select(F.col(key).alias("sid"), _vector(features).alias("vec"))
    if n_vectors < 2:
        return _empty_knn(seeds, key)
    pairs = None
    for shift in shifts:
        chunks = zorder_chunks(vectors, features, lows, highs, chunk_size, shift, n_vectors)
        # The closest of each pass suffice, and only they are shuffled.
        p = _top_vectors_with_ties(_vector_pairs(chunks, chunks, ["chunk"], features), k)
        pairs = p if pairs is None else pairs.unionByName(p)
    first = cut_lineage(_top_vectors_with_ties(pairs.dropDuplicates(["a_vec", "b_vec"]), k), "knn_candidates")
    edges = first.select("a_vec", "b_vec")
    two_hop = (
        edges.alias("x").join(edges.alias("y").hint("merge"), F.col("x.b_vec") == F.col("y.a_vec"))
        .select(F.col("x.a_vec").alias("a_vec"), F.col("y.b_vec").alias("b_vec"))
        .where(F.col("a_vec") != F.col("b_vec"))
    )
    refined = first.unionByName(_distances(two_hop, features)).dropDuplicates(["a_vec", "b_vec"])
    vector_knn = _top_vectors_with_ties(refined, k)
    return _expand_to_ids(vector_knn, seeds_vec, smallest_ids, k, key)


def knn_exact(seeds: DataFrame, features: Sequence[str], k: int = 5, chunk_size: int = 512,
              grid_features: int = 3, key: str = "id") -> DataFrame:
    """Exact k nearest neighbours over all seeds, without forming all pairs.

    1. A Z-order chunk pass gives every distinct vector ``v`` a bound ``R(v)``:
       about the k-th smallest distance to the other vectors of its chunk, and
       at least the k-th smallest distance over all vectors.
    2. Vectors are placed on multi-level grids over the ``grid_features``
       widest features; level L has cell side ``s * 2^L`` with ``s`` about the
       median of ``sqrt(R)``.  Each ``v`` probes, at the lowest level whose
       side reaches ``sqrt(R(v))``, the at most three cells per feature its
       box of half-width ``sqrt(R(v))`` overlaps; a vector outside them is
       farther than ``R(v)`` and cannot be among the k nearest.  The probe is
       an equi-join on (level, cell), so candidates stay near each vector.
    3. Candidates within ``R(v)`` are ranked; ties at the k-th distance are
       kept until vectors are expanded to ids.
    """
    vectors, smallest_ids = distinct_vectors(seeds, features, k, key)
    n_vectors, lows, highs = _bounds(vectors, features)
    seeds_vec = seeds.select(F.col(key).alias("sid"), _vector(features).alias("vec"))
    if n_vectors < 2:
        return _empty_knn(seeds, key)
    diameter_sq = sum((highs[f] - lows[f]) ** 2 for f in features)

    chunks = zorder_chunks(vectors, features, lows, highs, chunk_size, 0.0, n_vectors)
    kth = _reach(_vector_pairs(chunks, chunks, ["chunk"], features), ["a_vec"], "b_vec", k)
    # A vector with too few others in its chunk is bounded by the diameter.
    bounded = vectors.join(kth.withColumnRenamed("a_vec", "vec").hint("merge"), "vec", "left").select(
        "vec", F.coalesce(F.nanvl("reach", F.lit(None)), F.lit(diameter_sq + 10.0 ** -RANK_PLACES)).alias("bound"))
    bounded = cut_lineage(bounded)

    widest = sorted(features, key=lambda f: highs[f] - lows[f], reverse=True)[:grid_features]
    median = bounded.agg(F.percentile_approx(F.sqrt("bound"), 0.5, 1000)).first()[0]
    base = max(float(median or 0.0), 1e-6)

    # Level L has cell side base * 2^L; a vector probes at the lowest level
    # whose side is at least its radius, so its box spans at most three cells
    # per grid feature, however far its bound reaches.
    radius = F.sqrt(F.col("bound"))
    level = F.greatest(F.lit(0), F.ceil(F.log2(radius / F.lit(base)))).cast("int")
    probes = bounded.select("vec", "bound", level.alias("level"))
    # At most a few dozen levels exist (cell sides double), so this list is small.
    levels = [r["level"] for r in probes.select("level").distinct().collect()]

    def cell(c: Column, f: str) -> Column:
        side = F.lit(base) * F.pow(F.lit(2.0), F.col("level"))
        return F.floor((c - F.lit(lows[f])) / side).cast("long")

    homes = bounded.select("vec", F.explode(F.array(*[F.lit(v) for v in levels])).alias("level"))
    homes = homes.select("vec", "level", *[cell(F.col("vec")[f], f).alias(f"c{i}") for i, f in enumerate(widest)])
    for i, f in enumerate(widest):
        lo = cell(F.col("vec")[f] - F.sqrt(F.col("bound")), f)
        hi = cell(F.col("vec")[f] + F.sqrt(F.col("bound")), f)
        probes = probes.withColumn(f"c{i}", F.explode(F.sequence(lo, hi)))
    on = ["level"] + [f"c{i}" for i in range(len(widest))]
    a = probes.select(*on, F.col("vec").alias("a_vec"), "bound")
    b = homes.select(*on, F.col("vec").alias("b_vec"))
    total = None
    for f in features:
        d = F.col("a_vec")[f] - F.col("b_vec")[f]
        total = d * d if total is None else total + d * d
    cands = (
        a.join(b.hint("merge"), on).where(F.col("a_vec") != F.col("b_vec"))
        .select("a_vec", "b_vec", "bound", total.alias("sqdist"))
        .where(F.round("sqdist", RANK_PLACES) <= F.round("bound", RANK_PLACES))
        .drop("bound")
    )
    vector_knn = _top_vectors_with_ties(cands, k)
    return _expand_to_ids(vector_knn, seeds_vec, smallest_ids, k, key)


def _empty_knn(seeds: DataFrame, key: str) -> DataFrame:
    return seeds.select(
        F.col(key), F.lit(0).alias("rank"), F.col(key).alias("neighbor_id"),
        F.lit(0.0).alias("sqdist"),
    ).where(F.lit(False))
