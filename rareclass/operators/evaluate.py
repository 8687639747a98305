"""Evaluation of labelled predictions.

A prediction table holds ``model, id, sample_no, label, prediction, sign``:
one row per model and scored row.  Every metric is one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.spec import NEGATIVE_VERDICT, POSITIVE_VERDICT


def _hit():
    return (F.col("prediction") == F.col("label")).cast("double")


def accuracy(preds: DataFrame) -> DataFrame:
    """Per model: the share of rows whose prediction equals the label, and rows."""
    return preds.groupBy("model").agg(F.avg(_hit()).alias("accuracy"),
                                      F.count(F.lit(1)).alias("rows"))


def class_accuracy(preds: DataFrame) -> DataFrame:
    """Per model and label present: accuracy within that class (recall of
    positives, specificity of negatives) and rows.  An absent class has no row."""
    return preds.groupBy("model", "label").agg(F.avg(_hit()).alias("accuracy"),
                                               F.count(F.lit(1)).alias("rows"))


def original_true_positives(preds: DataFrame, positive: int = 1) -> DataFrame:
    """Real positives each model caught: label and prediction positive, original rows only."""
    return preds.where(
        (F.col("label") == positive) & (F.col("prediction") == positive) & (F.col("sign") == "O")
    ).select("model", "id")


def confusion_counts(preds: DataFrame, classes=(0, 1)) -> DataFrame:
    """Per model, every (label, prediction) cell, empty cells included.

    Counts are aggregated per model first (one row per model), and the cells
    are laid out from that row, so no join with the model list is needed.
    """
    cells = [(a, p) for a in classes for p in classes]
    aggs = [F.count(F.when((F.col("label") == a) & (F.col("prediction") == p), 1)).alias(f"c{i}")
            for i, (a, p) in enumerate(cells)]
    per_model = preds.groupBy("model").agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(a).cast("int").alias("label"), F.lit(p).cast("int").alias("prediction"),
                 F.col(f"c{i}").alias("rows"))
        for i, (a, p) in enumerate(cells)
    ])
    return per_model.select("model", F.inline(entries))


def select_best_model(preds: DataFrame) -> DataFrame:
    """The model with the highest overall accuracy; ties go to the first name."""
    acc = accuracy(preds)
    return acc.orderBy(F.col("accuracy").desc(), F.col("model")).limit(1).select("model", "accuracy")


def prediction_verdict(preds: DataFrame, positive: int = 1, key: str = "id") -> DataFrame:
    """Each prediction with the message shown to the user."""
    return preds.select(
        key, F.col("prediction").cast("int").alias("prediction"),
        F.when(F.col("prediction") == positive, F.lit(POSITIVE_VERDICT))
        .otherwise(F.lit(NEGATIVE_VERDICT)).alias("verdict"),
    )


def class_metrics(label: str = "label", prediction: str = "prediction", positive: int = 1) -> list[Column]:
    """Aggregates: overall accuracy, accuracy among positives and among
    negatives (NULL without any), and test rows."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return [
        F.avg(hit).alias("accuracy"),
        F.avg(F.when(F.col(label) == positive, hit)).alias("positive_accuracy"),
        F.avg(F.when(F.col(label) != positive, hit)).alias("negative_accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    ]


def per_class_metrics(scored: DataFrame, model: str) -> DataFrame:
    """The metrics of one model's labelled predictions, in one row."""
    return scored.agg(*class_metrics()).select(F.lit(model).alias("model"), "*")
