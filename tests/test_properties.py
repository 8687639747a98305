"""Property tests: exact neighbours and matrix products on random inputs."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rareclass.operators import matrix, neighbors
from rareclass.spec import FEATURES

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Small integer coordinates make duplicate vectors and distance ties common.
vectors = st.lists(st.tuples(*[st.integers(0, 3) for _ in FEATURES]), min_size=2, max_size=40)


@SETTINGS
@given(vectors)
def test_exact_knn_equals_brute_force(spark, vecs):
    rows = [(i, *map(float, v)) for i, v in enumerate(vecs)]
    seeds = spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} double" for f in FEATURES))
    want = {}
    for i, *a in rows:
        cands = sorted((round(sum((x - y) ** 2 for x, y in zip(a, b)), 6), j)
                       for j, *b in rows if j != i and a != b)
        if cands:
            want[i] = [j for _, j in cands[:5]]
    got = {}
    for r in neighbors.knn_exact(seeds, FEATURES, 5, chunk_size=4).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"]))
    assert {i: [j for _, j in sorted(v)] for i, v in got.items()} == want


shapes = st.tuples(st.integers(1, 5), st.integers(1, 5), st.integers(1, 5))


@SETTINGS
@given(shapes, st.integers(0, 10_000), st.sampled_from([0.0, 1.0, -2.5]), st.sampled_from([0.0, 0.5]))
def test_gemm_equals_numpy(spark, shape, seed, alpha, beta):
    r, c, q = shape
    rng = np.random.default_rng(seed)
    mats = {1: rng.integers(-2, 3, (r, c)), 2: rng.integers(-2, 3, (c, q)), 3: rng.integers(-2, 3, (r, q))}
    cells = [(m, i, j, float(a[i, j])) for m, a in mats.items() for i in range(a.shape[0])
             for j in range(a.shape[1]) if a[i, j] != 0]
    shapes_df = spark.createDataFrame([(m, a.shape[0], a.shape[1], "dense") for m, a in mats.items()],
                                      "mat_id long, n_rows long, n_cols long, layout string")
    cells_df = spark.createDataFrame(cells, "mat_id long, i long, j long, value double")
    tasks = spark.createDataFrame([(1, "gemm", 1, 2, 3, alpha, beta)],
                                  "task_id long, op string, a_id long, b_id long, c_id long, alpha double, beta double")
    out = matrix.gemm(matrix.shaped_tasks(tasks, shapes_df), matrix.valid_cells(cells_df, shapes_df))
    got = np.zeros((r, q))
    for row in out.collect():
        got[row["i"], row["j"]] = row["value"]
    assert np.allclose(got, alpha * mats[1] @ mats[2] + beta * mats[3])
