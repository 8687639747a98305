"""Locality-sensitive digests of documents from quartiles of byte-triplet counts.

A window of five bytes slides over the UTF-8 text, and six triplets of each
window are hashed into buckets.  A digest holds the length on a log scale and,
for each bucket, the quartile that its count falls into.  Unlike a
cryptographic hash, it changes little when a text changes little.

Null texts count as empty.  Short texts fill few buckets but get a digest too;
texts are read whole, and equal texts have equal digests.  A null id sorts
after all others; rows with the same id follow one another in order of text.
"""

from __future__ import annotations

import hashlib
import math
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm import corpus

#: Triplets are hashed into two to this power of buckets.
BUCKET_BITS = 10
#: Byte positions of each triplet within a window; all of them hold the newest byte.
TRIPLETS = ((4, 3, 2), (4, 3, 1), (4, 2, 1), (4, 2, 0), (4, 3, 0), (4, 1, 0))
#: What a doubling of the length adds to a difference.
LENGTH_WEIGHT = 0.02
#: Steps of the length code in a doubling.
LENGTH_STEPS = 8


def digest(text: bytes) -> bytes:
    """Length code and two bits for each bucket."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    data = np.concatenate([np.zeros(4, dtype=np.uint32), data])
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    if len(text):
        windows = [data[k:len(data) - 4 + k] for k in range(5)]
        for k, (a, b, c) in enumerate(TRIPLETS):
            h = (windows[a] | windows[b] << np.uint32(8) | windows[c] << np.uint32(16)) + np.uint32(k << 24)
            h *= np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x85EBCA6B)
            counts += np.bincount(h >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    places = [len(counts) * q // 4 for q in (1, 2, 3)]
    quartiles = np.partition(counts, places)[places]
    codes = (counts[:, None] > quartiles).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = codes @ np.array([1, 4, 16, 64], dtype=np.uint8)
    return bytes([min(255, round(LENGTH_STEPS * math.log2(len(text) + 1)))]) + packed.astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, down to 0: one minus the bounded difference of quartile codes and lengths."""
    left, right = (np.frombuffer(x[1:], dtype=np.uint8)[:, None] >> np.arange(0, 8, 2, dtype=np.uint8) & 3
                   for x in (a, b))
    most = int(np.maximum(left, right).sum())
    apart = int(np.maximum(left, right).sum() - np.minimum(left, right).sum()) / most if most else 0.0
    return max(0.0, 1.0 - apart - LENGTH_WEIGHT * abs(a[0] - b[0]) / LENGTH_STEPS)


def with_successors(docs: DataFrame) -> DataFrame:
    """Documents in partitions of descending ``doc_id``, each followed by the document that comes after its last.

    Only the first document of every range travels twice; after the last range
    comes the very first document.  Columns: ``doc_id``, ``text``, ``ahead``
    (true for the extra row at the end of a partition).
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    edges = sorted(set(splits), reverse=True)[:n - 1]
    below = F.size(F.filter(F.lit(edges).cast("array<bigint>"), lambda edge: edge > F.col("doc_id")))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"),
                        F.when(F.col("doc_id").isNull(), len(edges)).otherwise(below).alias("part"))
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "hash")
    firsts = keyed.groupBy("part").agg(F.max(order).alias("first")).orderBy("part").collect()
    follow = [(firsts[(i + 1) % len(firsts)].first.doc_id, firsts[(i + 1) % len(firsts)].first.hash, row.part)
              for i, row in enumerate(firsts)]
    ahead = F.broadcast(spark.createDataFrame(follow, "first_id long, first_hash long, before int"))
    places = F.array_compact(F.array(
        F.struct("part", F.lit(False).alias("ahead")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("ahead")))))
    return (keyed.join(ahead, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash")), "left")
            .select("doc_id", "text", "hash", F.inline(places))
            .repartitionById(len(edges) + 1, F.col("part"))
            .sortWithinPartitions("ahead", F.desc_nulls_last("doc_id"), F.desc("hash"))
            .select("doc_id", "text", "ahead"))


def document_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document and of an edited copy, and how alike they are.

    The edited copy ends with the beginning of the next document, by descending
    ``doc_id``, in place of its own second half.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, ahead in zip(*(batch.column(i) for i in range(3))):
                doc_id, text = doc_id.as_py(), text.as_py() or ""
                found = digest(text.encode("utf-8", "replace"))
                if last is not None:
                    rows.append(_compared(*last, text, found))
                if ahead.as_py():
                    last = None
                    break
                last = doc_id, text, found
            yield pa.RecordBatch.from_pylist(rows, schema=RESULT)

    return with_successors(corpus.documents(spark, tables_dir)).mapInArrow(compare, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compared(doc_id: int | None, text: str, found: bytes, next_text: str, next_found: bytes) -> dict:
    half = len(text) // 2
    edited = (text[:len(text) - half] + next_text[:half]).encode("utf-8", "replace")
    changed = digest(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited).hexdigest(),
            "fingerprint": b64encode(found).decode(), "edited_fingerprint": b64encode(changed).decode(),
            "near_edited": likeness(found, changed), "near_next": likeness(found, next_found)}
