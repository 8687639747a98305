"""Cleaning, encoding, neighbours, SMOTE, splits, correlation, matrices and metrics."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from rareclass.operators import (correlation, evaluate, history, matrix, neighbors, prepare, smote,
                                 split)
from rareclass.spec import FEATURE_SCALES, FEATURES

RAW = ("record_id long, gender string, age double, hypertension int, heart_disease int, "
       "ever_married string, work_type string, Residence_type string, avg_glucose_level double, "
       "bmi double, smoking_status string, stroke int")


def _raw(spark):
    # Made-up records for the test.
    rows = [
        (1, "Male", 50.0, 0, 0, "Yes", "Private", "Urban", 100.0, 20.0, "smokes", 0),
        (2, "Female", 60.0, 1, 0, "Yes", " private ", "Rural", None, float("nan"), None, 1),
        (3, "Female", 10.0, 0, 0, "No", "children", "Urban", 80.0, 18.0, "never smoked", 0),
        (4, "Male", None, 0, 1, "No", "CHILDREN", "Rural", float("nan"), 30.0, "  ", 0),
        (5, "Male", 70.0, None, 0, "Yes", "Govt_job", "Urban", 120.0, None, "formerly smoked", 1),
    ]
    return spark.createDataFrame(rows, RAW)


def test_cleaning_codes_means_and_nulls(spark):
    raw = _raw(spark)
    model = prepare.fit_cleaning(raw)
    rows = {r["id"]: r for r in prepare.clean_table(model, raw).collect()}
    # private 2, children 2, govt_job 1: ties alphabetical.
    assert [rows[i]["indexedWork"] for i in (1, 2, 3, 4, 5)] == [1.0, 1.0, 0.0, 0.0, 2.0]
    # Missing and blank smoking become "never smoked" (3 rows), the most frequent.
    assert [rows[i]["indexedSmoking"] for i in (1, 2, 3, 4, 5)] == [2.0, 0.0, 0.0, 0.0, 1.0]
    assert rows[2]["agl2"] == pytest.approx(100.0) and rows[4]["agl2"] == pytest.approx(100.0)
    assert rows[2]["bmi2"] == pytest.approx(68 / 3) and rows[5]["bmi2"] == pytest.approx(68 / 3)
    assert rows[4]["age"] is None and rows[5]["hypertension"] is None


def test_code_table_agrees_with_indexer_order(spark):
    raw = _raw(spark)
    table = prepare.code_table(raw, ["work_type"])
    order = [r["value"] for r in table.orderBy("code").collect()]
    normed = raw.select(F.lower(F.trim(F.col("work_type"))).alias("w"))
    assert order == list(StringIndexer(inputCol="w", outputCol="c").fit(normed).labels)


def test_mean_fill_fails_without_usable_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    with pytest.raises(Exception):
        prepare.mean_fill_stats(df, ["x"]).collect()
    ok = spark.createDataFrame([(1.0,), (3.0,), (None,), (float("nan"),)], "x double")
    assert prepare.mean_fill_stats(ok, ["x"]).collect()[0].asDict() == {"column_name": "x", "mean": 2.0, "replaced": 2}


def test_standardize_and_assemble(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, None), (2, 2.0, 5.0, 1.0), (3, 3.0, 5.0, None)],
                               "id long, a double, b double, c double")
    z = {r["id"]: r for r in prepare.standardize(df, ["a", "b", "c"]).collect()}
    assert [z[i]["z_a"] for i in (1, 2, 3)] == [-1.0, 0.0, 1.0]
    assert [z[i]["z_b"] for i in (1, 2, 3)] == [0.0, 0.0, 0.0]
    assert [z[i]["z_c"] for i in (1, 2, 3)] == [None, 0.0, None]
    arr = prepare.assemble_features(df, ["a", "c"]).orderBy("id").collect()[0]["features"]
    assert arr[0] == 1.0 and math.isnan(arr[1])


def _seeds(spark, n=300, dup=60, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((1000 + i, float(rng.randint(0, 90)), float(rng.randint(0, 1)), float(rng.randint(0, 4)),
                     round(rng.uniform(55, 260), 2), round(rng.uniform(15, 45), 1), float(rng.randint(0, 2))))
    # A hot vector repeated by many seeds, and exact distance ties.
    rows += [(5000 + i, 50.0, 0.0, 1.0, 100.0, 25.0, 1.0) for i in range(dup)]
    rows += [(7000, 50.0, 0.0, 1.0, 101.0, 25.0, 1.0), (7001, 50.0, 0.0, 1.0, 99.0, 25.0, 1.0)]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} double" for f in FEATURES))


def _brute_knn(rows, k=5):
    vecs = {r["id"]: np.array([r[f] for f in FEATURES]) for r in rows}
    out = {}
    for a, va in vecs.items():
        cands = []
        for b, vb in vecs.items():
            d = float(sum((x - y) * (x - y) for x, y in zip(va, vb)))
            if b != a and d > 0:
                cands.append((round(d, 6), b, d))
        cands.sort()
        out[a] = [(b, d) for _, b, d in cands[:k]]
    return out


def test_exact_knn_matches_brute_force_with_duplicates(spark):
    seeds = _seeds(spark)
    want = _brute_knn(seeds.collect())
    got = {}
    for r in neighbors.knn_exact(seeds, FEATURES, 5, chunk_size=64).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"], r["sqdist"]))
    for a, lst in want.items():
        mine = [(b, d) for _, b, d in sorted(got.get(a, []))]
        assert [b for b, _ in mine] == [b for b, _ in lst], a
        assert all(abs(x - y) < 1e-9 for (_, x), (_, y) in zip(mine, lst))


def test_blocked_knn_with_one_block_equals_exact(spark):
    seeds = _seeds(spark, n=120, dup=10)
    blocked = neighbors.knn_within_blocks(neighbors.assign_blocks(seeds, 1), FEATURES, 5)
    exact = neighbors.knn_exact(seeds, FEATURES, 5, chunk_size=32)
    key = lambda df: sorted((r["id"], r["rank"], r["neighbor_id"]) for r in df.collect())
    assert key(blocked) == key(exact)


def test_few_pairs_of_a_block_are_sorted_and_no_neighbour_is_lost(spark):
    blocked = neighbors.assign_blocks(_seeds(spark, n=600, dup=0), 1).localCheckpoint()
    knn = neighbors.knn_within_blocks(blocked, FEATURES, 5)
    sorted_pairs = knn._jdf.queryExecution().optimizedPlan().toString().split("Join Inner, (")[1].split("\n")[0]
    assert "a_reach" in sorted_pairs
    reach = neighbors._reach(neighbors.neighbor_pairs(blocked, FEATURES), ["block", "id"], "neighbor_id", 5)
    near = neighbors.neighbor_pairs(blocked, FEATURES, reach=reach)
    assert near.count() < 10 * blocked.count()
    assert knn.join(near, ["id", "neighbor_id"], "left_anti").count() == 0 and knn.count() == 5 * blocked.count()


def test_approx_knn_recall(spark):
    seeds = _seeds(spark, n=1500, dup=30, seed=11)
    want = _brute_knn(seeds.collect())
    got = {}
    for r in neighbors.knn_approx(seeds, FEATURES, 5, chunk_size=128).collect():
        got.setdefault(r["id"], set()).add(r["neighbor_id"])
    recalls = [len(got.get(a, set()) & {b for b, _ in lst}) / len(lst) for a, lst in want.items() if lst]
    assert sum(recalls) / len(recalls) >= 0.9
    assert all(len(got.get(a, ())) == len(lst) for a, lst in want.items())


def test_blocks_are_stable_and_balanced(spark):
    seeds = _seeds(spark, n=4000, dup=0)
    b1 = {r["id"]: r["block"] for r in neighbors.assign_blocks(seeds, 4).collect()}
    b2 = {r["id"]: r["block"] for r in neighbors.assign_blocks(seeds.repartition(7), 4).collect()}
    assert b1 == b2
    sizes = np.bincount(list(b1.values()), minlength=4)
    assert sizes.min() >= 0.8 * 1000 and sizes.max() <= 1.2 * 1000


def _samples(spark, seeds, parts=None):
    blocked = neighbors.assign_blocks(seeds if parts is None else seeds.repartition(parts), 2)
    knn = neighbors.knn_within_blocks(blocked, FEATURES, 5)
    return smote.smote_samples(knn, FEATURES, 10, 0)


def test_smote_rows_lie_on_segments_and_survive_repartitioning(spark):
    seeds = _seeds(spark, n=200, dup=5)
    s1 = _samples(spark, seeds)
    rows = s1.collect()
    vec = {r["id"]: np.array([r[f] for f in FEATURES]) for r in seeds.collect()}
    for r in rows:
        x, n = vec[r["id"]], vec[r["neighbor_id"]]
        got = np.array([r[f] for f in FEATURES])
        assert 0.0 <= r["gap"] < 1.0
        assert np.allclose(got, x + r["gap"] * (n - x))
    counts = {}
    for r in rows:
        counts[r["id"]] = counts.get(r["id"], 0) + 1
    assert set(counts.values()) == {10}
    key = lambda d: sorted(tuple(r) for r in d.collect())
    assert key(s1) == key(_samples(spark, seeds, parts=5))


def test_smote_small_cases(spark):
    schema = "id long, " + ", ".join(f"{f} double" for f in FEATURES)
    two = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), (2, 2.0, 4.0, 0.0, 0.0, 0.0, 0.0)], schema)
    rows = _samples(spark, two).collect()
    assert len(rows) == 20
    assert all(abs(r["hypertension"] - 2 * r["age"]) < 1e-12 for r in rows)
    same = spark.createDataFrame([(1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], schema)
    assert _samples(spark, same).count() == 0
    assert _samples(spark, two.where("id = 1")).count() == 0


def test_rebalance_keeps_originals_and_rounds_synthetic(spark):
    seeds = _seeds(spark, n=50, dup=0)
    clean = seeds.withColumn("stroke", F.lit(1)).unionByName(
        seeds.withColumn("stroke", F.lit(0)).withColumn("id", F.col("id") + 100000))
    samples = _samples(spark, seeds)
    r = smote.rebalance(clean, samples, FEATURE_SCALES)
    originals = r.where("sign = 'O'").drop("sign", "sample_no")
    assert sorted(map(tuple, originals.select(*clean.columns).collect())) == sorted(map(tuple, clean.collect()))
    for row in r.where("sign = 'N'").collect():
        assert row["age"] == round(row["age"]) and abs(row["agl2"] * 100 - round(row["agl2"] * 100)) < 1e-6
    counts = smote.row_counts(r).collect()[0]
    assert counts["total_rows"] == clean.count() + counts["synthetic_rows"] and counts["synthetic_rows"] % 10 == 0


def test_splits_are_disjoint_complete_and_near_seventy(spark):
    df = spark.range(0, 20000).select(F.col("id"), F.lit(0).alias("sample_no"),
                                      (F.col("id") % 10 == 0).cast("int").alias("stroke"))
    h = split.hash_split(df, ["id", "sample_no"])
    assert h.count() == 20000
    share = h.where("split = 'train'").count() / 20000
    assert abs(share - 0.7) <= max(0.01, 4 * math.sqrt(0.21 / 20000))
    s = split.stratified_split(df.unionByName(spark.createDataFrame([(99999, 0, None)], df.schema)),
                               ["id", "sample_no"], "stroke")
    assert s.count() == 20000
    for cls, n in ((0, 18000), (1, 2000)):
        share = s.where(f"stroke = {cls} AND split = 'train'").count() / n
        assert abs(share - 0.7) <= max(0.01, 4 * math.sqrt(0.21 / n))
    again = split.stratified_split(df.repartition(3), ["id", "sample_no"], "stroke")
    key = lambda d: sorted((r["id"], r["split"]) for r in d.collect())
    assert key(again) == key(s)


def test_label_codes_by_frequency(spark):
    df = spark.createDataFrame([(0,), (1,), (1,), (None,)], "stroke int")
    got = {r["stroke"]: (r["rows"], r["code"]) for r in split.label_codes(df, "stroke").collect()}
    assert got == {1: (2, 0.0), 0: (1, 1.0)}


def test_correlation_matches_numpy_and_constant_is_null(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=200)
    b = 0.5 * a + rng.normal(size=200)
    rows = [(float(x), float(y), 3.0) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation.correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-12)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] == 1.0
    table = correlation.correlation_table(correlation.correlation_pairs(df, ["a", "b", "c"]), ["a", "b", "c"])
    first = table.collect()[0]
    assert first["feature"] == "a" and first["b"] == round(np.corrcoef(a, b)[0, 1], 2)


def _coords(name, m):
    return [(name, i, j, float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1]) if m[i, j] != 0]


def test_matrix_jobs_match_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-3, 4, size=(4, 3)).astype(float)
    b = rng.integers(-3, 4, size=(3, 2)).astype(float)
    c = rng.integers(-3, 4, size=(4, 2)).astype(float)
    x = rng.integers(-3, 4, size=(3, 1)).astype(float)
    a2 = rng.integers(-3, 4, size=(4, 3)).astype(float)
    shapes = spark.createDataFrame([(1, 4, 3, "dense"), (2, 3, 2, "dense"), (3, 4, 2, "dense"), (4, 3, 1, "dense"),
                                    (5, 4, 3, "sparse")], "mat_id long, n_rows long, n_cols long, layout string")
    cells = spark.createDataFrame(_coords(1, a) + _coords(2, b) + _coords(3, c) + _coords(4, x) + _coords(5, a2)
                                  + [(1, 9, 9, 5.0)], "mat_id long, i long, j long, value double")
    tasks = spark.createDataFrame([
        (10, "add", 1, 5, None, 2.0, -1.0), (11, "gram", 1, None, None, 0.5, 0.0),
        (12, "gemv", 1, 4, None, 1.0, 0.0), (13, "gemm", 1, 2, 3, 2.0, 3.0), (14, "gemm", 1, 1, None, 1.0, 0.0),
    ], "task_id long, op string, a_id long, b_id long, c_id long, alpha double, beta double")
    shaped, valid = matrix.shaped_tasks(tasks, shapes), matrix.valid_cells(cells, shapes)

    def dense(df, shape, has_j=True):
        out = np.zeros(shape)
        for r in df.collect():
            out[r["i"], r["j"] if has_j else 0] = r["value"]
        return out

    assert np.allclose(dense(matrix.add(shaped, valid), (4, 3)), 2 * a - a2)
    assert np.allclose(dense(matrix.gram(shaped, valid), (3, 3)), 0.5 * a.T @ a)
    assert np.allclose(dense(matrix.gemv(shaped, valid), (4, 1), has_j=False), a @ x)
    gemm = matrix.gemm(shaped, valid)
    assert np.allclose(dense(gemm.where("task_id = 13"), (4, 2)), 2 * a @ b + 3 * c)
    assert gemm.where("task_id = 14").count() == 0
    problems = {(r["problem"], r["task_id"], r["mat_id"]) for r in matrix.validate(shapes, cells, tasks).collect()}
    assert problems == {("cell_out_of_shape", None, 1), ("shape_mismatch", 14, None)}


def test_metrics_on_built_predictions(spark):
    rows = [("m1", 1, 0, 1, 1, "O"), ("m1", 2, 0, 0, 0, "O"), ("m1", 3, 1, 1, 1, "N"), ("m1", 4, 0, 0, 1, "O"),
            ("m2", 1, 0, 1, 0, "O"), ("m2", 2, 0, 0, 0, "O"), ("m2", 3, 1, 1, 0, "N"), ("m2", 4, 0, 0, 0, "O")]
    p = spark.createDataFrame(rows, "model string, id long, sample_no int, label int, prediction int, sign string")
    acc = {r["model"]: r["accuracy"] for r in evaluate.accuracy(p).collect()}
    assert acc == {"m1": 0.75, "m2": 0.5}
    cls = {(r["model"], r["label"]): r["accuracy"] for r in evaluate.class_accuracy(p).collect()}
    assert cls[("m1", 1)] == 1.0 and cls[("m2", 1)] == 0.0 and cls[("m1", 0)] == 0.5
    assert {(r["model"], r["id"]) for r in evaluate.original_true_positives(p).collect()} == {("m1", 1)}
    cm = {(r["model"], r["label"], r["prediction"]): r["rows"] for r in evaluate.confusion_counts(p).collect()}
    assert len(cm) == 8 and cm[("m2", 0, 1)] == 0 and cm[("m1", 0, 1)] == 1
    assert evaluate.select_best_model(p).collect()[0]["model"] == "m1"
    no_pos = p.where("label = 0").withColumnRenamed("model", "m")
    m = evaluate.per_class_metrics(no_pos.where("m = 'm1'"), "m1").collect()[0]
    assert m["positive_accuracy"] is None and m["test_rows"] == 2


@pytest.mark.parametrize("constant", [1.0, 107.6])
def test_constant_columns_have_no_correlation_and_zero_scores(spark, constant):
    from rareclass.operators import correlation, prepare

    df = spark.range(0, 1000, 1, 4).select("id", F.lit(constant).alias("c"), F.col("id").cast("double").alias("x"))
    pairs = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation.correlation_pairs(df, ["c", "x"]).collect()}
    assert pairs == {("c", "c"): 1.0, ("x", "x"): 1.0, ("c", "x"): None, ("x", "c"): None}
    assert {r["z_c"] for r in prepare.standardize(df, ["c", "x"]).collect()} == {0.0}


def test_blank_category_is_unknown(spark):
    from rareclass.operators import quality

    row = {c: 1 for c in quality.CHECK_ORDER} | {"record_id": 1, "gender": "  ", "ever_married": "yes ",
           "work_type": "Private", "Residence_type": "URBAN", "smoking_status": None, "bmi": 20.0,
           "avg_glucose_level": 90.0}
    kinds = {c: "string" for c in quality.ALLOWED_CATEGORIES} | {"bmi": "double", "avg_glucose_level": "double"}
    df = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} {kinds.get(c, 'long')}" for c in row))
    assert [tuple(r) for r in quality.rule_violations(df).collect()] == [(1, "gender", "unknown_category")]


def test_dense_matrix_indices_are_split(spark, monkeypatch):
    """One dense row and one dense column, in many parts each, give what numpy gives."""
    monkeypatch.setattr(matrix, "PRODUCTS", 50)
    a = np.zeros((40, 40))
    a[3, :], a[:, 5] = np.arange(1, 41), np.arange(2, 42)
    cells = spark.createDataFrame(
        [(1, int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))] + [(2, j, 0, float(j + 1)) for j in range(40)],
        "mat_id long, i long, j long, value double")
    tasks = spark.createDataFrame(
        [(1, "gram", 1, None, None, 1.0, 0.0), (2, "gemv", 1, 2, None, 2.0, 0.0), (3, "gemm", 1, 1, None, 1.0, 0.0)],
        "task_id long, op string, a_id long, b_id long, c_id long, alpha double, beta double").withColumn("fits", F.lit(True))
    x = np.arange(1, 41.0)
    for made, want in ((matrix.gram(tasks, cells), a.T @ a), (matrix.gemm(tasks, cells), a @ a),
                       (matrix.gemv(tasks, cells).withColumn("j", F.lit(0)), 2 * (a @ x)[:, None])):
        got = np.zeros(want.shape)
        for r in made.collect():
            got[r["i"], r["j"]] = r["value"]
        assert np.allclose(got, want)


def test_site_features_with_copies_late_versions_and_unknown_arrivals(spark):
    def day(n):
        return n and dt.datetime(2024, 1, n)

    # Made-up records and requests for the test.
    rows = [(1, 1, 1, 7, 0, 100.0), (1, 1, 3, 7, 0, 100.0),     # a version and its copy
            (1, 5, 6, 8, 1, 50.0), (1, 2, 8, 7, 1, 1.0),        # a correction at another site, then a late older version
            (2, 1, None, 7, 1, 10.0), (2, 1, 2, 7, 1, 10.0),    # nobody knows when this version came first
            (3, None, 2, 7, None, float("nan"))]
    records = spark.createDataFrame(
        [(r, day(u), day(i), *rest) for r, u, i, *rest in rows],
        "record_id long, updated_at timestamp, ingested_at timestamp, site_id long, stroke int, avg_glucose_level double")
    asked = spark.createDataFrame([(10, 7, day(4)), (11, 7, day(9)), (12, 8, day(9)), (13, 9, day(9)), (14, None, day(9))],
                                  "request_id long, site_id long, sent_at timestamp")
    got = {r[0]: tuple(r[3:]) for r in history.site_features(asked, records).collect()}
    assert got == {10: (2, 0, 0.0, 100.0, day(3)), 11: (1, 0, None, None, day(8)),
                   12: (1, 1, 1.0, 50.0, day(6)), 13: (0, 0, None, None, None)}


def test_running_totals_span_days_and_skip_rows_without_group_or_time(spark):
    t = dt.datetime
    rows = [("a", t(2024, 1, 1, 5), 1, None), ("a", t(2024, 1, 1, 5), 2, 10), ("a", t(2024, 1, 1, 6), 4, None),
            ("a", t(2024, 1, 3), 8, None), ("a", t(2024, 1, 9), None, 11), ("b", t(2024, 1, 2), None, 12),
            ("b", t(2024, 1, 2, 1), 16, None), (None, t(2024, 1, 2), 32, 13), ("b", None, 64, 14)]
    events = spark.createDataFrame(rows, "site string, time timestamp, n long, asked long").withColumn("last", F.col("n"))
    got = {r["asked"]: (r["site"], r["n"], r["last"]) for r in history.running_totals(
        events, "site", "time", ["n"], ["last"], "asked IS NOT NULL").collect()}
    assert got == {10: ("a", 3, 2), 11: ("a", 15, 8), 12: ("b", 0, None)}
