"""Training and evaluation jobs.

The rebalanced table R is split within each class (oversampling before the
split, as in the original workflow); rows with a missing feature are left out
of fit and test.  Metrics are reported per model by original label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.text import norm_sql
from rareclass.operators import models, prepare, smote, split
from rareclass.operators.evaluate import per_class_metrics
from rareclass.plans.cleaning import CLEANING_INPUTS, labelled_current
from rareclass.plans.rebalance import SMOTE, build_rebalanced_with_model, rebalanced_from
from rareclass.session import cut_lineage, fresh_dir
from rareclass.sources.tables import write_table
from rareclass.spec import CATEGORICALS, FEATURES

KEYS = ["id", "sample_no"]


def split_rebalanced(spark: SparkSession, tables_dir: str, out_dir: str):
    """Clean and rebalance once, split once: (cleaning model, train, test)."""
    cleaning, rebalanced = build_rebalanced_with_model(spark, tables_dir, f"{out_dir}/data")
    parts = split.stratified_split(rebalanced, KEYS, "stroke")
    usable = models.complete_rows(parts)
    return cleaning, usable.where(F.col("split") == "train"), usable.where(F.col("split") == "test")


def _train_one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    out = fresh_dir(spark, f"train_{name}")
    cleaning, train, test = split_rebalanced(spark, tables_dir, out)
    return models.train_and_evaluate(train, test, [name], prefix=cleaning, save_to=f"{out}/models")


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the default decision tree on the rebalanced training part; per-class test accuracy."""
    return _train_one(spark, tables_dir, "decision_tree")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a ten-tree random forest (seed 4); per-class test accuracy."""
    return _train_one(spark, tables_dir, "random_forest")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit elastic-net logistic regression (10 iterations, penalty 0.3, mix 0.8)."""
    return _train_one(spark, tables_dir, "logistic")


def compare_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train tree, forest and logistic model on one shared split, save each with
    its cleaning stages, and write and return the metrics table.

    Models go to ``<out_dir>/models/<name>`` as new versions, so later runs may
    use the same folder; ``scoring.score_batch`` takes such a model folder.
    """
    run = fresh_dir(spark, "compare_models")
    cleaning, train, test = split_rebalanced(spark, tables_dir, run)
    test = cut_lineage(test)
    metrics = models.train_and_evaluate(train, test, list(models.ESTIMATORS), prefix=cleaning,
                                        save_to=f"{out_dir or run}/models")
    return write_table(metrics, f"{run}/metrics")


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test row scored by the fitted decision tree: probabilities and prediction."""
    out = fresh_dir(spark, "score_holdout")
    _, train, test = split_rebalanced(spark, tables_dir, out)
    model = models.fit_model(train, models.decision_tree())
    return models.score(model, test, keep=["id", "sample_no", "sign", F.col("stroke").alias("label")])


RAW_NUMBERS = ("age", "hypertension", "heart_disease")


def raw_forest_pipeline() -> Pipeline:
    """Codes for five categoricals (NULL and unseen at the extra code),
    training-mean fills for glucose and BMI, then the forest."""
    normalised = ", ".join(f"{norm_sql(c)} AS {c}_norm" for c in CATEGORICALS)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {normalised} FROM __THIS__"),
        StringIndexer(inputCols=[f"{c}_norm" for c in CATEGORICALS],
                      outputCols=[f"{c}_code" for c in CATEGORICALS], handleInvalid="keep"),
        Imputer(inputCols=["avg_glucose_level", "bmi"], outputCols=["glucose_filled", "bmi_filled"],
                strategy="mean"),
    ])


RAW_FEATURES = tuple(f"{c}_code" for c in CATEGORICALS) + RAW_NUMBERS + ("glucose_filled", "bmi_filled")


def train_raw_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control run: a forest on raw ten-attribute records without rebalancing."""
    cur = labelled_current(spark, tables_dir)
    cur = cur.where(" AND ".join(f"{c} IS NOT NULL" for c in RAW_NUMBERS))
    parts = cut_lineage(split.stratified_split(cur, ["record_id"], "stroke"))
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    prep = raw_forest_pipeline().fit(train)
    model = models.fit_model(train, RandomForestClassifier(
        labelCol=models.LABEL_CODE, featuresCol=models.FEATURE_VECTOR, numTrees=10),
        RAW_FEATURES, prefix=list(prep.stages), keys=["record_id"])
    scored = models.score(model, test, keep=[F.col("stroke").alias("label")])
    return per_class_metrics(scored, "raw_forest")


def untouched_holdout(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split first and fit cleaning on the training part only: cleaned training rows and cleaned test rows.

    Rows with a null age or hypertension are in neither part; cleaning fills the other features.
    """
    cur = (labelled_current(spark, tables_dir).select(*CLEANING_INPUTS)
           .where("age IS NOT NULL AND hypertension IS NOT NULL"))
    parts = cut_lineage(split.stratified_split(cur, ["record_id"], "stroke"))
    cleaning = prepare.fit_cleaning(parts.where(F.col("split") == "train"))
    train, test = (cut_lineage(prepare.clean_table(cleaning, parts.where(F.col("split") == part)))
                   for part in ("train", "test"))
    return train, test


def train_only_rebalance_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Honest holdout: clean and oversample the training part only, and test
    the tree on untouched original rows."""
    train, test = untouched_holdout(spark, tables_dir)
    model = models.fit_model(cut_lineage(rebalanced_from(train, SMOTE)), models.decision_tree())
    scored = models.score(model, test, keep=[F.col("stroke").alias("label")])
    return per_class_metrics(scored, "decision_tree_train_only")


def smote_train_only_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by class and provenance after cleaning and oversampling the training part by itself."""
    cur = labelled_current(spark, tables_dir).select(*CLEANING_INPUTS)
    train = cut_lineage(split.stratified_split(cur, ["record_id"], "stroke").where(F.col("split") == "train"))
    clean = cut_lineage(prepare.clean_table(prepare.fit_cleaning(train), train))
    return smote.provenance_counts(rebalanced_from(clean, SMOTE))


def logistic_coefficients(spark: SparkSession, tables_dir: str, reg: float = 0.3,
                          elastic_net: float = 0.8) -> DataFrame:
    """Converged elastic-net logistic coefficients of the cleaned table, on the
    original feature scale (the penalty applies to standardised features)."""
    from pyspark.ml.feature import VectorAssembler

    _, clean = build_clean(spark, tables_dir)
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="x").transform(
        models.complete_rows(clean)).select("x", F.col("stroke").cast("double").alias("y"))
    fit = LogisticRegression(featuresCol="x", labelCol="y", regParam=reg, elasticNetParam=elastic_net,
                             standardization=True, fitIntercept=True, maxIter=500, tol=1e-12,
                             family="binomial").fit(data)
    rows = [("intercept", float(fit.intercept))] + [
        (f, float(w)) for f, w in zip(FEATURES, fit.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def build_clean(spark: SparkSession, tables_dir: str):
    from rareclass.plans.cleaning import fitted_cleaning

    model, clean = fitted_cleaning(spark, tables_dir)
    return model, cut_lineage(clean)
