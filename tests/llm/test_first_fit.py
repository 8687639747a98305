"""First-fit decreasing in groups: against a plain version, and exact round trips of all ids."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rareclass.llm import bpe, first_fit, packing


def plain_first_fit(sizes, capacity):
    bins, placed = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = next((b for b, used in enumerate(bins) if used + sizes[i] <= capacity), len(bins))
        if at == len(bins):
            bins.append(0)
        placed[i] = (at, bins[at])
        bins[at] += sizes[i]
    return [placed[i] for i in range(len(sizes))]


@pytest.mark.parametrize("sizes", [[5], [7, 7, 7], [3, 9, 1, 4, 4, 10, 2, 2, 6], list(range(1, 11)) * 13])
def test_tournament_tree_equals_plain_first_fit(sizes):
    bins, offsets = first_fit.first_fit_decreasing(np.array(sizes), 10)
    assert list(zip(bins.tolist(), offsets.tolist())) == plain_first_fit(sizes, 10)


def checked(rows, capacity):
    """Sequences of (start, length, offset) rows are gapless and within the capacity; returns their fill."""
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.length > 0 and r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= capacity
    return fill


def test_documents_come_back_whole(spark, tmp_path):
    draw = random.Random(3)
    texts = [None, "", " \n", "a", "long text " * 500] + [
        " ".join(draw.choices(["word", "Épée", "12!", "zzyzx"], k=draw.randint(1, 90))) for _ in range(200)]
    texts += ["same length here " * 12] * 300   # too long to pair up, so that gaps stay open
    rows = [*enumerate(texts), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, length string")
    path = bpe.vocabulary_path()
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = first_fit.packed_documents(spark, str(tmp_path), capacity=64, group=128).collect()
    fill = checked(got, 64)
    library = Tokenizer.from_file(path)
    want = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], dtype="<u4").tobytes()
            for i, t in enumerate(texts)}
    parts = {}
    for r in got:
        assert r.doc_tokens == len(want[r.doc_id]) // 4
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][4 * r.start:4 * (r.start + r.length)])
        parts.setdefault(r.doc_id, []).append((r.start, r.length))
    for i, ids in want.items():
        held = sorted(s for start, n in parts[i] for s in range(start, start + n))
        assert held == sorted([*range(len(ids) // 4)] * (2 if i == 7 else 1))
    # Four or five groups, each with one sequence that isn't full and at most a hundredth of padding.
    assert len(fill) * 64 <= 1.02 * sum(fill.values()) + 6 * 64


def test_sequences_hold_the_ids(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (3, "four " * 30)], "doc_id long, text string")
    path = bpe.vocabulary_path()
    pieces = packing.tokenised_pieces(docs, path, 16)
    made = packing.sequences(first_fit.with_ids(first_fit.pack(pieces, 16), docs, path, 16)).collect()
    assert sorted(r.length for r in made)[-1] == 16 and all(len(r.ids) == 4 * r.length for r in made)
    assert first_fit.pack(pieces.limit(0), 16).count() == 0
