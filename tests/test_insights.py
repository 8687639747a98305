"""Factors, fills, intervals and calibration against numpy and plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rareclass.operators import factors, fills, models, resampling
from rareclass.plans import insights
from rareclass.plans.cleaning import fitted_cleaning
from rareclass.spec import FEATURES


def test_factors_equal_numpy_on_nearly_collinear_columns(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(5000, 3))
    x = np.column_stack([x, x[:, 0] + 1e-8 * draw.normal(size=5000), x[:, 0] - x[:, 1]])
    y = x[:, :4] @ [1.0, 2.0, 3.0, 4.0]
    names = ["a", "b", "c", "d", "e", "y"]
    table = spark.createDataFrame(np.column_stack([x, y]).tolist(), [*names]).repartition(7)
    found = factors.triangular_factors(table, [F.col(n) for n in names])[0]
    assert factors.independent(found[:, :5]) == [0, 1, 2, 3]
    # Sums of products would lose the eight digits by which two columns differ.
    assert np.linalg.lstsq(found[:, :4], found[:, 5], rcond=None)[0] == pytest.approx([1, 2, 3, 4], abs=1e-5)
    variances, directions = factors.principal_directions(found[:, :3])
    _, s, v = np.linalg.svd(x[:, :3], full_matrices=False)
    assert variances == pytest.approx(s ** 2) and np.abs((directions * v).sum(1)) == pytest.approx(np.ones(3))
    by_group = factors.triangular_factors(table, [F.col("a")], F.when(F.col("b") > 0, 1).otherwise(0))
    assert by_group[1][0, 0] ** 2 == pytest.approx((x[x[:, 1] > 0, 0] ** 2).sum())
    assert factors.triangular_factors(table.limit(0), [F.col("a")]) == {}


def plain_fills(x, a, b):
    """Both measures filled row by row until no fill changes."""
    gaps_a, gaps_b = np.isnan(a), np.isnan(b)
    a, b = np.where(gaps_a, np.nanmean(a), a), np.where(gaps_b, np.nanmean(b), b)
    for _ in range(2000):
        before = np.concatenate([a, b])
        for own, other, gaps in ((a, b, gaps_a), (b, a, gaps_b)):
            design = np.column_stack([x, other])
            own[gaps] = design[gaps] @ np.linalg.lstsq(design[~gaps], own[~gaps], rcond=None)[0]
        if np.abs(np.concatenate([a, b]) - before).max() < 1e-12:
            break
    return a, b


def test_fills_equal_a_plain_version(spark):
    draw = np.random.default_rng(3)
    x = np.column_stack([np.ones(400), draw.normal(50, 20, 400), draw.integers(0, 2, 400), np.zeros(400)])
    a = 80 + x[:, 1] / 2 + draw.normal(0, 5, 400)
    b = 20 + a / 20 + 3 * x[:, 2] + draw.normal(0, 2, 400)
    a[draw.random(400) < 0.2], b[draw.random(400) < 0.3] = np.nan, np.nan
    rows = [(i, *map(float, x[i]), float(a[i]) if i % 2 or a[i] == a[i] else None, float(b[i])) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, one double, age double, flag double, never double, a double, b double")
    fit = fills.fit_fills(table, ("a", "b"), [F.col(c) for c in ("one", "age", "flag", "never")])
    got = np.array([tuple(r) for r in table.orderBy("id").select(*fit.fill()).collect()])
    assert got == pytest.approx(np.column_stack(plain_fills(x, a, b)), abs=1e-6)


def test_fills_of_records(spark, sf0001):
    rows = insights.fill_from_attributes(spark, sf0001).collect()
    assert any(r.glucose_filled for r in rows) and any(r.bmi_filled for r in rows)
    assert all(np.isfinite([r.agl2, r.bmi2]).all() for r in rows)


def test_intervals_cover_the_true_value():
    draw = np.random.default_rng(5)
    hit = 0
    for seed in range(300):
        right = int(draw.binomial(1500, 0.8))
        found = resampling.metric_intervals({(1, 1): right, (1, 0): 1500 - right}, ["m"], resamples=1000, seed=seed)
        (_, _, value, low, high), _, missing = found
        hit += low <= 0.8 <= high
        e = 1.96 * (value * (1 - value) / 1500) ** 0.5
        assert abs(low - value + e) < 0.2 * e and abs(high - value - e) < 0.2 * e
        assert missing == ("negative_accuracy", "m", None, None, None)
    assert hit > 0.9 * 300
    both = resampling.metric_intervals({(0, 0, 0): 900, (0, 1, 0): 50, (1, 1, 0): 60}, ["b", "a"])
    difference = next(r for r in both if r[:2] == ("accuracy", "a - b"))
    assert difference[2] == pytest.approx((900 + 50 - 900 - 60) / 1010) and difference[3] < difference[2] < difference[4]
    assert {r[2:] for r in resampling.metric_intervals({}, ["a"])} == {(None, None, None)}


def test_effects_and_components_equal_numpy(spark, sf0001):
    rows = [r.asDict() for r in models.complete_rows(fitted_cleaning(spark, sf0001)[1]).collect()]
    table = {f: np.array([r[f] for r in rows]) for f in (*FEATURES, "stroke")}
    columns = {"intercept": np.ones(len(rows))} | {f: table[f] for f in ("age", "hypertension", "agl2", "bmi2")}
    for f in ("indexedWork", "indexedSmoking"):
        columns |= {f"{f}={int(c)}": (table[f] == c) * 1.0 for c in np.unique(table[f]) if c > 0}
    x = np.column_stack(list(columns.values()))
    fit = np.linalg.lstsq(x, table["stroke"], rcond=None)[0]
    inverse = np.linalg.inv(x.T @ x)
    robust = np.sqrt(np.diag(inverse @ (x.T * (table["stroke"] - x @ fit) ** 2) @ x @ inverse))
    got = sorted(insights.adjusted_effects(spark, sf0001).collect(), key=lambda r: r.position)
    assert [r.term for r in got] == list(columns)
    assert [r.coefficient for r in got] == pytest.approx(fit, rel=1e-6, abs=1e-10)
    assert [r.std_error for r in got] == pytest.approx(robust, rel=1e-6, abs=1e-10)

    z = np.column_stack([(table[f] - table[f].mean()) / table[f].std(ddof=1) for f in FEATURES])
    values = np.linalg.eigvalsh(np.cov(z.T))[::-1]
    found = insights.principal_components(spark, sf0001).collect()
    assert [r.variance_share for r in found[::6]] == pytest.approx(values / values.sum(), abs=1e-9)
    loadings = np.array([r.loading for r in found]).reshape(6, 6)
    assert np.cov((z @ loadings.T).T) == pytest.approx(np.diag(values), abs=1e-9)


def test_calibrated_risks(spark, sf001):
    rows = sorted(insights.calibrate_risk(spark, sf001).collect(), key=lambda r: r.prob_1)
    assert all(a.risk <= b.risk for a, b in zip(rows, rows[1:])) and len({r.id for r in rows}) == len(rows)
    strokes = sum(r.stroke for r in rows)
    assert abs(sum(r.risk for r in rows) - strokes) <= 4 * (2 / strokes) ** 0.5 * strokes
    assert sum((r.risk - r.stroke) ** 2 for r in rows) < sum((r.prob_1 - r.stroke) ** 2 for r in rows)
