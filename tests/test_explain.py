"""Shapley values of the tree against all sets of features, and models whose save was interrupted."""

from __future__ import annotations

import random
from itertools import combinations
from math import factorial

import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import functions as F

from rareclass.operators import explain, models

FEATURES = ("a", "b", "c", "d")


@pytest.fixture(scope="module")
def fitted(spark):
    draw = random.Random(4)
    rows = []
    for i in range(800):
        a, b, c = draw.random(), draw.randrange(4) * 1.0, draw.random()
        rows.append((i, a, b, c, 1.0, int(a + (b == 2) - c * (b > 0) + draw.gauss(0, 0.2) > 0.5)))
    table = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, stroke int")
    return table, models.fit_model(table, models.decision_tree(), FEATURES, keys=["id"])


def worth(node, row, known, positive):
    """The tree's probability with only ``known`` features, straight from its nodes."""
    if node.getClass().getSimpleName() == "LeafNode":
        stats = list(node.impurityStats().stats())
        return stats[positive] / sum(stats)
    name = FEATURES[node.split().featureIndex()]
    left, right = worth(node.leftChild(), row, known, positive), worth(node.rightChild(), row, known, positive)
    if name in known:
        return left if row[name] <= node.split().threshold() else right
    n_left, n_right = (sum(x.impurityStats().stats()) for x in (node.leftChild(), node.rightChild()))
    return (n_left * left + n_right * right) / (n_left + n_right)


def test_shapley_values_equal_all_subsets(fitted):
    table, model = fitted
    leaves = explain.tree_leaves(model, FEATURES)
    values = explain.shapley_values(leaves, FEATURES)
    rows = models.score(model, table.limit(60), keep=list(FEATURES)).withColumns(
        {f"v_{f}": c for f, c in values.items()}).collect()
    tree = next(s for s in model.stages if isinstance(s, DecisionTreeClassificationModel))
    root, positive = tree._java_obj.rootNode(), models.label_values(model).index("1")
    base = explain.expected_value(leaves)
    assert base == pytest.approx(table.where("stroke = 1").count() / table.count(), abs=1e-12)
    for row in rows:
        assert base + sum(row[f"v_{f}"] for f in FEATURES) == pytest.approx(row.prob_1, abs=1e-9)
        assert row.v_d == 0
        for f in FEATURES[:3]:
            others = [g for g in FEATURES if g != f]
            want = sum(factorial(n) * factorial(len(others) - n) / factorial(len(FEATURES))
                       * (worth(root, row, {*s, f}, positive) - worth(root, row, set(s), positive))
                       for n in range(len(FEATURES)) for s in combinations(others, n))
            assert row[f"v_{f}"] == pytest.approx(want, abs=1e-12)


def test_interrupted_save_leaves_the_previous_model(spark, fitted, tmp_path):
    table, model = fitted
    folder = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, folder)
    models.save_model(model, folder)
    # As a crash leaves it: newer, with stages but without the mark.
    (tmp_path / "model" / "saved=99999999999999999999-cut" / "stages" / "0").mkdir(parents=True)
    loaded = models.load_model(spark, folder)
    assert models.score(loaded, table, keep=["id"]).agg(F.sum("prob_1")).first() == models.score(
        model, table, keep=["id"]).agg(F.sum("prob_1")).first()
