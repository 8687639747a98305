"""Hard negatives against brute force, with ties, few rows and odd ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rareclass.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every=5, positives=5, first=3):
    usable = {i: (y, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, y in rows
              if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, y) for i, (y, v) in usable.items() if i != a)
        for p_score, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and -50 * p_score <= -100 * r[0] <= -95 * p_score][:first]
            out += [(a, p, k, n, -p_score, -score) for k, (score, n, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("size, scale", [(64, 0.15), (5, 1.0), (3, 1e5)])
def test_equals_brute_force(spark, monkeypatch, size, scale):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", 90)
    draw = random.Random(size)
    rows = [(i, [draw.gauss(0, scale) for _ in range(size)], draw.choice([0, 0, 0, 1, 2, 3])) for i in range(300)]
    rows += [(300 + i, rows[i][1], draw.randrange(3)) for i in range(60)]      # equal vectors tie
    rows += [(400, rows[0][1], 9), (405, [0.0] * size, 1), (410, None, 1), (415, [None] * size, 1),
             (420, [math.nan] * size, 1), (425, [math.inf] * size, 2), (430, rows[3][1], None), (None, rows[3][1], 1),
             (435, [], 1), (440, rows[5][1][:2], 0)]
    table = spark.createDataFrame([(*r, "extra") for r in rows + rows[:9]], SCHEMA)
    got = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_few_rows(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [0.9, 0.0], 0), (2, [0.5, 0.0], 1)]
    table = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    is_anchor = F.col("vec_id") == 0
    assert [tuple(r) for r in negatives.hard_negatives(table, is_anchor).collect()] == [
        (0, 1, 1, 2, 256 * 230, 256 * 128)]
    assert negatives.hard_negatives(table.where("label = 1"), is_anchor).count() == 0
    assert negatives.hard_negatives(table.limit(0), is_anchor).count() == 0


def test_scores_of_bytes_equal_products():
    draw = np.random.default_rng(1)
    anchors, candidates = draw.integers(-200, 200, (7, 24)), draw.integers(-300, 77, (50, 24))
    got = negatives.scores(negatives.subset_sums(anchors), negatives.bit_planes(candidates))
    assert (got == candidates @ anchors.T).all()
