"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles.  Each permutation of the
shingles gives two signature values, the smallest and the largest hash, so half
the permutations of plain MinHash do.  Bands of values propose documents that
may be alike.

Every step keeps groups of copies small before they meet:

1. Documents with the same set collapse into one, whatever their number.
2. Members of a band's bucket are compared by signature, in blocks, and each
   keeps only one link: to the smallest document its block connects it with.
3. The clusters that these links form are compared on full sets, again in
   blocks, and confirmed links give the components.

Links are never listed pair by pair.  Documents without words (or without
text) have an empty set and are alike to nothing.  A null id is alike to
nothing and keeps a null component; rows that share an id are one document.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm import corpus
from rareclass.llm.blocks import pair_blocks
from rareclass.llm.components import connected_components
from rareclass.session import cut_lineage

#: Bands of a signature and values in each; half of the values are minima, half maxima.
BANDS, BAND_VALUES = 16, 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Signatures that agree this much less than asked are still compared on full sets (about five standard errors).
SLACK = 0.2
#: Documents of a bucket, and of a cluster, that are compared in one task.
BUCKET_BLOCK, CLUSTER_BLOCK = 2000, 500

_DRAWS = np.random.default_rng(20240229)
FACTORS = _DRAWS.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _DRAWS.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def shingles(text: str | None, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a whole text.

    Words are what ASCII white space separates, with A to Z in lower case.  A
    text with fewer words than a shingle has one, made of all of them.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(words_each, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:len(words) - size + 1 + k]) * SPREAD[k % 4]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest and largest hash of the set under each permutation, minima and maxima in turn."""
    low, high = (np.empty(PERMUTATIONS, dtype=np.uint64) for _ in range(2))
    for i in range(PERMUTATIONS):
        hashes = found * FACTORS[i] + OFFSETS[i]
        hashes ^= hashes >> np.uint64(32)
        low[i], high[i] = hashes.min(), hashes.max()
    return np.column_stack([low, high]).ravel()


def _sketches(docs: DataFrame, words_each: int) -> DataFrame:
    """Set size, set digest, keys of the bands and a short signature of each document."""
    @F.arrow_udf("n_shingles long, digest binary, bands array<long>, short binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, digests, bands, shorts = [], [], [], []
            for text in batch:
                found = shingles(text.as_py(), words_each)
                sizes.append(len(found))
                if not len(found):
                    digests.append(None), bands.append(None), shorts.append(None)
                    continue
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                values = signature(found)
                bands.append([struct.unpack("<q", xxhash.xxh3_64_digest(row.tobytes(), seed=i))[0]
                              for i, row in enumerate(values.reshape(BANDS, BAND_VALUES))])
                shorts.append(values.astype(np.uint8).tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(shorts, pa.binary())], names=["n_shingles", "digest", "bands", "short"])

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


class _Groups:
    """Union of small integers, each group known by its smallest member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def of(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = sorted((self.of(i), self.of(j)))
        self.parent[b] = a


def _agreeing(signatures: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``left``, the rows of ``right`` after it whose signatures agree often enough.

    One byte of each value is compared, so one in 256 unequal values agrees too.
    """
    need = int(least * signatures.shape[1])
    for i in left.tolist():
        later = right[right > i] if left is right else right
        agree = (signatures[later] == signatures[i]).sum(1)
        yield i, later[agree >= need]


def _sides(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of the two blocks that a task compares; the same object twice for a block with itself."""
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    return (left, left) if not len(right) else (left, right)


def _stars(ids: np.ndarray, groups: _Groups) -> pa.Table:
    """A link from each joined member to the first of its group."""
    links = [(ids[i], ids[groups.of(i)]) for i in range(len(ids)) if groups.of(i) != i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _bucket_links(sketches: DataFrame, least: float) -> DataFrame:
    """Links between documents whose band values meet and whose signatures agree."""
    members = sketches.select("doc_id", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), "doc_id")

    def link(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        signatures = np.frombuffer(b"".join(block.column("short").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        groups = _Groups(len(ids))
        for i, alike in _agreeing(signatures, *_sides(block.column("side").to_numpy()), least - SLACK):
            for j in alike.tolist():
                groups.join(i, j)
        return _stars(ids, groups)

    blocks = pair_blocks(members, "bucket", "doc_id", BUCKET_BLOCK).join(sketches.select("doc_id", "short"), "doc_id")
    return blocks.groupBy("bucket", "left_block", "right_block").applyInArrow(link, "a long, b long")


def _confirmed_links(clusters: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links of each cluster whose full sets are alike enough."""
    def link(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        sets = [shingles(text.as_py(), words_each) for text in block.column("text")]
        sizes = np.array([*map(len, sets)])
        signatures = np.array([signature(s).astype(np.uint8) for s in sets])
        groups = _Groups(len(ids))
        for i, alike in _agreeing(signatures, *_sides(block.column("side").to_numpy()), percent / 100 - SLACK):
            for j in alike.tolist():
                if groups.of(i) == groups.of(j) or 100 * min(sizes[i], sizes[j]) < percent * max(sizes[i], sizes[j]):
                    continue
                both = np.concatenate([sets[i], sets[j]])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    groups.join(i, j)
        return _stars(ids, groups)

    blocks = pair_blocks(clusters, "cluster", "doc_id", CLUSTER_BLOCK).join(docs.select("doc_id", "text"), "doc_id")
    return blocks.groupBy("cluster", "left_block", "right_block").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of shingles share at least ``percent`` of their union.

    ``docs`` has ``doc_id`` (bigint) and ``text``.  Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (true for that document).
    """
    sketches = cut_lineage(_sketches(docs, words_each), "sketches")
    usable = sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    firsts = cut_lineage(usable.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min("bands").alias("bands"), F.min("short").alias("short")), "distinct-sets")
    clusters = connected_components(_bucket_links(firsts, percent / 100)).toDF("doc_id", "cluster")
    links = _confirmed_links(clusters, docs, words_each, percent)
    same_id = usable.join(firsts.select("digest", F.col("doc_id").alias("first")), "digest").where(
        "doc_id <> first").select("doc_id", "first")
    components = connected_components(links.union(same_id)).toDF("doc_id", "component")
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on three-word shingles with 85 % in common."""
    return near_duplicates(corpus.documents(spark, tables_dir), words_each=3, percent=85)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group (five-word shingles, 80 % in common), with all their columns.

    Rows with equal id and equal text count once, also those without an id.
    Each text is shuffled once: by id where there is one, else by itself.
    """
    repeats = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("repeat")).distinct()
    named = docs.where("doc_id IS NOT NULL")
    kept = named.join(repeats, named["doc_id"] == repeats["repeat"], "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.union(docs.where("doc_id IS NULL").dropDuplicates(["text"]))
