"""Near-duplicate vectors by p-stable hashing for Euclidean distance.

Vectors are normalised, so a small distance means a high cosine.  In each of
several tables, random Gaussian projections are cut into steps of fixed width
and their numbers name a bucket.  Vectors that share a bucket are compared by
their exact cosine in double precision.

A table takes more projections the more vectors there are, so that a bucket
holds about as many unlike vectors at every size, and there are as many tables
as it takes to let close pairs meet all the same.  Work therefore grows a
little faster than the number of vectors, but far slower than its square.

Equal vectors collapse into one before hashing, and large buckets are compared
in blocks.  A pair that meets in several tables counts in the first one only.
Pairs aren't listed: each vector gathers its number of links and one link to
the smallest vector that its block connects it with.

A vector that is null, empty or zero, or holds a null or non-finite component,
is linked with nothing, nor is one without an id.  Vectors of different sizes
don't link.  Repeated rows of an id and vector count as one vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm.blocks import pair_blocks
from rareclass.llm.components import connected_components
from rareclass.session import cut_lineage
from rareclass.sources.tables import read_table

LEAST_COSINE = 0.9
#: Width of the steps that a projection is cut into.
STEP = 1.8
#: Unlike vectors that a vector meets in a bucket, at most, and share of the pairs at the least cosine that never meet.
MATES, MISSED = 500, 0.001
BLOCK = 2000
#: Rows of a block that are compared with the others at once.
ROWS_AT_ONCE = 64


def same_step(cosine: float) -> float:
    """Probability that two normalised vectors fall into the same step of a projection."""
    steps = STEP / math.sqrt(max(2 - 2 * cosine, 1e-12))
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-steps * steps / 2))


def table_plan(vectors: int, least: float) -> tuple[int, int]:
    """Number of tables, and of projections in each, for so many vectors."""
    projections = max(1, math.ceil(math.log(max(vectors, 1) / MATES) / -math.log(same_step(0))))
    return math.ceil(math.log(MISSED) / math.log1p(-min(same_step(least) ** projections, 1 - MISSED))), projections


@lru_cache(maxsize=8)
def _projections(size: int, tables: int, projections: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draws = np.random.default_rng(size)
    return (draws.standard_normal((size, tables * projections)), draws.uniform(0, STEP, tables * projections),
            draws.integers(1, 1 << 62, projections) * 2 + 1)


def bucket_keys(unit: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """Bucket of each normalised vector (row) in each table."""
    directions, shifts, mix = _projections(unit.shape[1], tables, projections)
    steps = np.floor((unit @ directions + shifts) / STEP).astype(np.int64)
    return (steps.reshape(len(unit), tables, projections) * mix).sum(2)


def _normalised(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _bucketed(distinct: DataFrame, plan: tuple[int, int]) -> DataFrame:
    """One row for each vector and table, with the bucket."""
    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.list_value_length(batch).to_numpy()
            found: list = [None] * len(batch)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for row, key in zip(rows.tolist(), bucket_keys(_normalised(batch.take(pa.array(rows))), *plan)):
                    found[row] = key
            yield pa.array(found, pa.list_(pa.int64()))

    return distinct.select("digest", F.size("embedding").alias("size"), keys("embedding").alias("keys")).select(
        "digest", "size", F.posexplode("keys").alias("table", "key")).select(
        F.xxhash64("size", "table", "key").alias("bucket"), "table", "digest")


def _linked(least: float, plan: tuple[int, int]):
    """What each vector of a pair of blocks is linked with: copies counted, and the first vector of its group."""
    def link(block: pa.Table) -> pa.Table:
        ids, copies = block["vec_id"].to_numpy(), block["copies"].to_numpy()
        side, table = block["side"].to_numpy(), block["table"][0].as_py()
        unit = _normalised(block["embedding"])
        earlier = bucket_keys(unit, *plan)[:, :table]
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        within = not len(right)
        right = left if within else right
        links, group = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for start in range(0, len(left), ROWS_AT_ONCE):
            rows = left[start:start + ROWS_AT_ONCE]
            a, b = np.nonzero(unit[rows] @ unit[right].T >= least)
            a, b = rows[a], right[b]
            if within:
                a, b = a[b > a], b[b > a]
            new = ~(earlier[a] == earlier[b]).any(1)
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            for row in np.unique(a):
                together = np.unique(group[np.append(b[a == row], row)])
                if len(together) > 1:
                    group[np.isin(group, together)] = together[0]
        found = np.flatnonzero(links)
        return pa.table({"digest": block["digest"].take(found), "vec_id": ids[found], "links": links[found],
                         "first": ids[group[found]]})

    return link


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links of ``vectors`` (``vec_id``, ``embedding``) at a cosine of ``least`` or more.

    Returns one row per row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable over links)
    and ``kept`` (true for that vector).
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    digest = F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit("second"), "embedding").alias("y"))
    rows = vectors.select("vec_id", "embedding", F.when(usable, digest).alias("digest"))
    distinct = cut_lineage(
        rows.where("digest IS NOT NULL").groupBy("digest", "vec_id").agg(F.any_value("embedding").alias("embedding"))
        .groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
                               F.any_value("embedding").alias("embedding")), "distinct-vectors")
    plan = table_plan(distinct.count(), least)
    buckets = cut_lineage(_bucketed(distinct, plan), "vector-buckets")
    blocks = pair_blocks(buckets, "bucket", "digest", BLOCK).join(distinct, "digest")
    links = cut_lineage(blocks.groupBy("bucket", "left_block", "right_block").applyInArrow(
        _linked(least, plan), "digest struct<x:long,y:long>, vec_id long, links long, first long"), "vector-links")
    members = rows.where("digest IS NOT NULL").select("vec_id", "digest").distinct()
    same = members.join(distinct.select("digest", F.col("vec_id").alias("first")), "digest").select("vec_id", "first")
    components = connected_components(links.select("vec_id", "first").union(same).toDF("a", "b")).toDF("vec_id", "component")
    counts = distinct.select("digest", "copies").join(
        links.groupBy("digest").agg(F.sum("links").alias("links")), "digest", "left").select(
        "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return rows.drop("embedding").join(counts, "digest", "left").join(components, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
