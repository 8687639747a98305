"""Model pipelines: training, scoring and per-class evaluation with MLlib.

A model pipeline assembles the features, codes the label by falling
frequency (so code 0 is the larger class after rebalancing), fits a
classifier and decodes its prediction back to the original label.  Scores
are reported by original label: the probability of each label value is read
through the fitted label codes, so code 1 never silently stands for the
positive class.  A cleaning model can be prepended so that a saved pipeline
scores raw records.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.spec import FEATURES

# Identify the rows of a rebalanced table.
KEYS = ("id", "sample_no")
LABEL_CODE = "indexedLabel"
FEATURE_VECTOR = "indexedFeatures"
# Folder within a saved model that marks it as complete.
FINISHED = "finished"


def decision_tree() -> DecisionTreeClassifier:
    """One classification tree: Gini impurity, depth at most 5, 32 bins."""
    return DecisionTreeClassifier(labelCol=LABEL_CODE, featuresCol=FEATURE_VECTOR, impurity="gini",
                                  maxDepth=5, maxBins=32)


def random_forest(trees: int = 10, seed: int = 4) -> RandomForestClassifier:
    """A forest of ``trees`` classification trees with a fixed model seed."""
    return RandomForestClassifier(labelCol=LABEL_CODE, featuresCol=FEATURE_VECTOR, numTrees=trees,
                                  seed=seed, impurity="gini", maxDepth=5, maxBins=32)


def logistic(max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8) -> LogisticRegression:
    """Binary elastic-net logistic regression on standardised features."""
    return LogisticRegression(labelCol=LABEL_CODE, featuresCol=FEATURE_VECTOR, maxIter=max_iter,
                              regParam=reg, elasticNetParam=elastic_net, standardization=True,
                              fitIntercept=True, family="binomial")


ESTIMATORS = {
    "decision_tree": decision_tree,
    "random_forest": random_forest,
    "logistic": logistic,
}


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with every feature present; others are left out of fit and test."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def stable_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash partition by ``keys`` into a fixed number of partitions and sort
    inside each, so that split finding, which samples rows in partition
    order, sees the same rows in every run and a fit is reproducible."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys).sortWithinPartitions(*keys)


def fit_model(train: DataFrame, estimator, features: Sequence[str] = FEATURES,
              label: str = "stroke", prefix: Sequence[Transformer] = (),
              keys: Sequence[str] | None = KEYS) -> PipelineModel:
    """Fit label codes, assembler, classifier and label decoder on ``train``.

    ``prefix`` holds already fitted stages (such as cleaning) that run first;
    ``keys`` identify rows for a reproducible training order.
    """
    if keys and all(k in train.columns for k in keys):
        train = stable_order(train, keys)
    staged = PipelineModel(stages=list(prefix)).transform(train) if prefix else train
    label_model = StringIndexer(inputCol=label, outputCol=LABEL_CODE, handleInvalid="error",
                                stringOrderType="frequencyDesc").fit(staged)
    pipeline = Pipeline(stages=[
        *prefix,
        VectorAssembler(inputCols=list(features), outputCol=FEATURE_VECTOR, handleInvalid="keep"),
        label_model,
        estimator,
        IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=label_model.labels),
    ])
    return pipeline.fit(train)


def with_prefix(prefix: PipelineModel, model: PipelineModel) -> PipelineModel:
    """One pipeline of fitted cleaning stages followed by a fitted model's stages."""
    return PipelineModel(stages=list(prefix.stages) + list(model.stages))


def label_values(model: PipelineModel) -> list[str]:
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.getOutputCol() == LABEL_CODE:
            return list(stage.labels)
    raise ValueError("pipeline has no label coding stage")


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str], positive: str = "1",
          negative: str = "0") -> DataFrame:
    """Probabilities of the negative and positive label and the prediction:
    the label with the higher probability, the negative one on a tie."""
    labels = label_values(model)
    probs = vector_to_array(F.col("probability"))

    def prob_of(value: str):
        return probs[labels.index(value)] if value in labels else F.lit(0.0)

    out = model.transform(df)
    return out.select(
        *keep, prob_of(negative).alias("prob_0"), prob_of(positive).alias("prob_1"),
    ).withColumn("prediction", F.when(F.col("prob_1") > F.col("prob_0"), 1).otherwise(0).cast("int"))


def save_model(model: PipelineModel, folder: str) -> None:
    """Save a model as the newest version in ``folder``; earlier versions stay readable.

    A version counts once its mark is written, after all of the model.
    """
    version = f"{folder}/saved={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    model.write().save(version)
    SparkSession.active().range(0).write.parquet(f"{version}/{FINISHED}")


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the newest finished version saved in ``folder``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [status.getPath() for status in (files.listStatus(root) if files.exists(root) else [])]
    done = [p.toString() for p in versions if p.getName().startswith("saved=")
            and files.exists(jvm.org.apache.hadoop.fs.Path(p, f"{FINISHED}/_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"no saved model in {folder}")
    return PipelineModel.load(max(done))


def train_and_evaluate(train: DataFrame, test: DataFrame, names: Sequence[str],
                       prefix: PipelineModel | None = None, save_to: str | None = None,
                       features: Sequence[str] = FEATURES, label: str = "stroke") -> DataFrame:
    """Fit each named model on ``train``, save it (with the cleaning prefix, if
    given) as the newest version below ``save_to``, and report per-class accuracy on
    ``test``, one row per model."""
    from rareclass.operators.evaluate import per_class_metrics

    if all(k in train.columns for k in KEYS):
        train = stable_order(train, KEYS)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        for name in names:
            model = fit_model(train, ESTIMATORS[name](), features, label, keys=None)
            if save_to:
                saved = with_prefix(prefix, model) if prefix is not None else model
                save_model(saved, f"{save_to}/{name}")
            scored = score(model, test, keep=[F.col(label).alias("label")])
            results.append(per_class_metrics(scored, name))
    finally:
        train.unpersist()
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
