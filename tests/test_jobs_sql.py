"""Jobs against their check SQL, on the smallest dataset and on the copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from rareclass.plans import cleaning, rebalance, records
from tests.conftest import  duck


def test_approx_distinct_within_five_percent(spark, sf0001):
    exact = {r[0]: r[1] for r in duck(sf0001).execute(
        "SELECT site_id, count(DISTINCT record_id) FROM health_records GROUP BY 1").fetchall()}
    got = {r["site_id"]: r["approx_records"] for r in records.approx_distinct_records_by_site(spark, sf0001).collect()}
    assert set(got) == set(exact)
    for site, n in exact.items():
        assert got[site] == n if n <= 50 else abs(got[site] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf0001):
    values = {}
    for r in cleaning.cleaned(spark, sf0001).collect():
        for f in cleaning.QUANTILE_FEATURES:
            if r[f] is not None:
                values.setdefault(f, []).append(r[f])
    for r in cleaning.approx_feature_quantiles(spark, sf0001).collect():
        xs = sorted(values[r["feature"]])
        n = len(xs)
        lo, hi = r["quantile"] * n - 0.001 * n, r["quantile"] * n + 0.001 * n
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert any(lo - 1 <= k <= hi + 1 for k in ranks), (r, ranks[:3], lo, hi)
