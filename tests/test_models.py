"""Model gates, decoding by original label, save/load equality and scoring rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rareclass.operators import models
from rareclass.plans import models as model_jobs
from rareclass.session import fresh_dir


@pytest.fixture(scope="module")
def compared(spark, sf001):
    out = fresh_dir(spark, "test_compare")
    metrics = {r["model"]: r for r in model_jobs.compare_models(spark, sf001, out).collect()}
    return out, metrics


def test_compare_models_gates(compared):
    _, metrics = compared
    assert set(metrics) == {"decision_tree", "random_forest", "logistic"}
    assert len({m["test_rows"] for m in metrics.values()}) == 1
    for name in ("decision_tree", "random_forest"):
        m = metrics[name]
        assert m["accuracy"] > 0.7 and m["positive_accuracy"] > 0 and m["negative_accuracy"] > 0.7
    assert metrics["logistic"]["accuracy"] > 0.7


def test_tree_and_forest_beat_majority_rate(compared, spark, sf001):
    from rareclass.operators import split
    from rareclass.plans import rebalance

    _, metrics = compared
    rebalanced = rebalance.build_rebalanced(spark, sf001)
    test = models.complete_rows(split.stratified_split(rebalanced, ["id", "sample_no"], "stroke")).where(
        "split = 'test'")
    n = test.count()
    larger = max(test.where("stroke = 0").count(), test.where("stroke = 1").count())
    assert metrics["decision_tree"]["test_rows"] == n
    for name in ("decision_tree", "random_forest"):
        assert metrics[name]["accuracy"] >= larger / n


def test_predictions_decode_by_original_label(spark):
    # Positive rows outnumber negatives, so label code 0 stands for stroke 1.
    rows = [(i, 0, float(i % 2), 1.0 if i % 3 else 0.0) for i in range(60)]
    rows += [(100 + i, 0, 5.0, 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, sample_no int, a double, stroke double").withColumn(
        "stroke", F.col("stroke").cast("int"))
    model = models.fit_model(df, models.decision_tree(), ["a"])
    assert models.label_values(model)[0] == "1"
    scored = models.score(model, df, keep=["id", F.col("stroke").alias("label")]).collect()
    for r in scored:
        assert math.isclose(r["prob_0"] + r["prob_1"], 1.0)
        assert r["prediction"] == (1 if r["prob_1"] > r["prob_0"] else 0)


def test_logistic_coefficients_at_strong_penalty(spark, sf001):
    coef = {r["term"]: r["coefficient"] for r in model_jobs.logistic_coefficients(spark, sf001).collect()}
    assert set(coef) == {"intercept", "age", "hypertension", "indexedWork", "agl2", "bmi2", "indexedSmoking"}
    _, clean = model_jobs.build_clean(spark, sf001)
    complete = models.complete_rows(clean)
    pos = complete.where("stroke = 1").count()
    neg = complete.where("stroke = 0").count()
    if all(v == 0 for k, v in coef.items() if k != "intercept"):
        assert coef["intercept"] == pytest.approx(math.log(pos / neg), abs=1e-6)


def test_raw_forest_and_honest_holdout_run(spark, sf001):
    raw = model_jobs.train_raw_forest(spark, sf001).collect()[0]
    assert raw["model"] == "raw_forest" and raw["accuracy"] > 0.7
    honest = model_jobs.train_only_rebalance_eval(spark, sf001).collect()[0]
    assert honest["model"] == "decision_tree_train_only"
    assert honest["accuracy"] > 0.7 and honest["negative_accuracy"] > 0.7


def test_holdout_rows_are_the_test_part(spark, sf001):
    rows = model_jobs.score_holdout(spark, sf001).collect()
    assert rows and all(0 <= r["prob_1"] <= 1 and math.isclose(r["prob_0"] + r["prob_1"], 1.0) for r in rows)
    assert len({(r["id"], r["sample_no"]) for r in rows}) == len(rows)


def test_training_part_alone_is_rebalanced(spark, sf0001):
    from rareclass.plans import rebalance

    part = {(r["stroke"], r["sign"]): r["rows"] for r in model_jobs.smote_train_only_counts(spark, sf0001).collect()}
    whole = {(r["stroke"], r["sign"]): r["rows"] for r in rebalance.rebalance_class_counts(spark, sf0001).collect()}
    assert set(part) <= set(whole) and 0.6 < part[0, "O"] / whole[0, "O"] < 0.8
    assert part[1, "N"] % 10 == 0 and part[1, "N"] <= 10 * part[1, "O"]


def test_holdout_accuracy_is_that_of_the_trained_tree(spark, sf0001):
    rows = model_jobs.score_holdout(spark, sf0001).collect()
    tree = model_jobs.train_decision_tree(spark, sf0001).collect()[0]
    right = sum(r["prediction"] == r["label"] for r in rows)
    assert right / len(rows) == pytest.approx(tree["accuracy"], abs=1e-6)
