"""Supervised bins and ranked features against plain recursive versions."""

from __future__ import annotations

import random
from collections import Counter
from math import log2

import pytest

from rareclass.operators import selection
from rareclass.plans import insights


def entropy(labels):
    return -sum(n / len(labels) * log2(n / len(labels)) for n in Counter(labels).values())


def plain_cuts(rows):
    """Cuts of (value, label) rows, by trying each one anew."""
    best = None
    for cut in sorted({v for v, _ in rows})[:-1]:
        left, right = [y for v, y in rows if v <= cut], [y for v, y in rows if v > cut]
        rest = (len(left) * entropy(left) + len(right) * entropy(right)) / len(rows)
        if best is None or round(rest, 12) < best[0]:
            best = round(rest, 12), cut, left, right
    if best is None:
        return []
    _, cut, left, right = best
    every = left + right
    gain = entropy(every) - (len(left) * entropy(left) + len(right) * entropy(right)) / len(every)
    k, k1, k2 = (len(set(y)) for y in (every, left, right))
    delta = log2(3 ** k - 2) - (k * entropy(every) - k1 * entropy(left) - k2 * entropy(right))
    if gain <= (log2(len(every) - 1) + delta) / len(every):
        return []
    return plain_cuts([r for r in rows if r[0] <= cut]) + [cut] + plain_cuts([r for r in rows if r[0] > cut])


def conditional(rows, x, z):
    """I(x; label | z) in bits, from counts of the rows themselves."""
    n, joint, xz, yz, of_z = len(rows), Counter(), Counter(), Counter(), Counter()
    for r in rows:
        joint[r[x], r["stroke"], r[z]] += 1
        xz[r[x], r[z]] += 1
        yz[r["stroke"], r[z]] += 1
        of_z[r[z]] += 1
    return sum(k / n * log2(k * of_z[c] / (xz[a, c] * yz[b, c])) for (a, b, c), k in joint.items())


def test_bins_and_ranks_equal_plain_versions(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(900):
        a, noise = draw.gauss(0, 1), draw.random()
        rows.append((round(a, 1), round(a, 1) ** 3, round(noise, 2), int(draw.random() < (0.1 if abs(a) < 0.7 else 0.8))))
    rows += [(None, None, float("nan"), 1), (None, None, None, 0)]
    table = spark.createDataFrame(rows, "a double, cubed double, noise double, stroke int")
    cuts = selection.description_length_cuts(table, ["a", "cubed", "noise"])
    assert cuts["a"] == plain_cuts([(r[0], r[3]) for r in rows if r[0] is not None]) and len(cuts["a"]) >= 2
    assert cuts["cubed"] == [c ** 3 for c in cuts["a"]] and cuts["noise"] == []

    bins = table.select("stroke", *(selection.binned(c, cuts[c]).alias(c) for c in cuts))
    got = selection.ranked_features(selection.pair_counts(bins, list(cuts)), list(cuts))
    held = [r.asDict() | {"none": 0} for r in bins.collect()]
    assert [r[0] for r in got] == ["a", "noise", "cubed"] or [r[0] for r in got] == ["a", "cubed", "noise"]
    for i, (name, rank, n, relevance, score) in enumerate(got):
        assert rank == i + 1 and n == len({r[name] for r in held})
        assert relevance == pytest.approx(conditional(held, name, "none"), abs=1e-12)
        before = [r[0] for r in got[:i]]
        want = sum(conditional(held, name, b) for b in before) / len(before) if before else relevance
        assert score == pytest.approx(want, abs=1e-12)
    assert selection.description_length_cuts(table.limit(0), ["a"]) == {"a": []}


def test_features_and_groups_of_records(spark, sf0001):
    rows = {r.column_name: r for r in insights.choose_features(spark, sf0001).collect()}
    assert sorted(r.rank for r in rows.values()) == [*range(1, 11)] and rows["age"].rank == 1
    groups = insights.subgroup_audit(spark, sf0001).collect()
    totals = {}
    for r in groups:
        found = totals.setdefault(r.attribute, [0, 0, 0.0])
        found[0] += r.test_rows
        found[1] += r.positives
        found[2] += r.positives * (r.positive_accuracy or 0)
        assert (r.positive_accuracy is None) == (r.positives == 0) == (r.positive_low is None)
        assert r.positives == 0 or 0 <= r.positive_low <= r.positive_accuracy + 1e-12 <= r.positive_high + 2e-12
    assert len(totals) == 7 and len({(a, b, round(c)) for a, b, c in totals.values()}) == 1
