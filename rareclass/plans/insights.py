"""Jobs that say what the cleaned table and the models' figures are worth."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.draws import unit_draw
from rareclass.functions.text import norm
from rareclass.operators import factors, fills, models, prepare, resampling, selection
from rareclass.operators.evaluate import class_metrics
from rareclass.plans.cleaning import CLEANING_INPUTS, fitted_cleaning, labelled_current
from rareclass.plans.models import untouched_holdout
from rareclass.plans.rebalance import SMOTE, rebalanced_from
from rareclass.plans.records import SPEC
from rareclass.session import cut_lineage, fresh_dir
from rareclass.sources.tables import write_table
from rareclass.spec import ATTRIBUTES, CATEGORICALS, FEATURES

#: Share of known values that the report on fills hides and predicts.
HIDDEN = 0.2


def metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracies of the three models on untouched records, and their differences, with 95 % intervals."""
    clean, test = untouched_holdout(spark, tables_dir)
    train = cut_lineage(rebalanced_from(clean, SMOTE))
    names, scored = list(models.ESTIMATORS), test.select("stroke", *FEATURES)
    for i, name in enumerate(names):
        done = [f"by_{k}" for k in range(i)]
        scored = models.score(models.fit_model(train, models.ESTIMATORS[name]()), scored,
                              keep=["stroke", *FEATURES, *done]).withColumnRenamed("prediction", f"by_{i}").drop("prob_0", "prob_1")
    kinds = scored.groupBy("stroke", *(f"by_{i}" for i in range(len(names)))).count().collect()
    rows = resampling.metric_intervals({tuple(k)[:-1]: k["count"] for k in kinds}, names)
    return write_table(spark.createDataFrame(rows, "metric string, model string, value double, low double, high double"),
                       f"{fresh_dir(spark, 'metric_intervals')}/intervals")


def calibrate_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Honest probabilities of stroke for untouched records, from a forest trained on oversampled ones.

    Half of the test part fixes the calibration, a non-decreasing function of
    the forest's probability; it is applied to the other half.  Forest and
    calibration are saved side by side.
    """
    out = fresh_dir(spark, "calibrate_risk")
    clean, test = untouched_holdout(spark, tables_dir)
    forest = models.fit_model(cut_lineage(rebalanced_from(clean, SMOTE)), models.random_forest())
    half = (unit_draw("calibration", 0, "stroke", "id") < 0.5).alias("fixes")
    scored = cut_lineage(models.score(forest, test, keep=["id", "stroke", half]), "scored")
    # Equal probabilities are averaged first: the fit then sees each once.
    points = scored.where("fixes").groupBy("prob_1").agg(F.avg("stroke").alias("rate"), F.count("*").cast("double").alias("rows"))
    calibration = IsotonicRegression(featuresCol="prob_1", labelCol="rate", weightCol="rows", predictionCol="risk").fit(points)
    models.save_model(forest, f"{out}/model")
    models.save_model(PipelineModel(stages=[calibration]), f"{out}/calibration")
    return write_table(calibration.transform(scored.where("NOT fixes")).select("id", "stroke", "prob_1", "risk"), f"{out}/risks")


def principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of variance and loadings of the standardized features' principal components."""
    clean = cut_lineage(models.complete_rows(fitted_cleaning(spark, tables_dir)[1]))
    scaled = prepare.standardize(clean, FEATURES)
    found = factors.triangular_factors(scaled, [F.col(f"z_{f}") for f in FEATURES])
    variances, directions = factors.principal_directions(found.get(0, np.zeros((0, len(FEATURES)))))
    total = variances.sum()
    return spark.createDataFrame(
        [(k + 1, f, float(variances[k] / total) if total else None, float(directions[k, i]))
         for k in range(len(FEATURES)) for i, f in enumerate(FEATURES)],
        "component int, feature string, variance_share double, loading double")


def code_columns(clean: DataFrame, columns: tuple[str, ...] = ("indexedWork", "indexedSmoking")) -> dict[str, Column]:
    """A 0/1 column for each category code above 0 that occurs, by name."""
    codes = clean.agg(*(F.sort_array(F.collect_set(c)).alias(c) for c in columns)).first()
    return {f"{c}={int(code)}": F.when(F.col(c) == code, 1.0).otherwise(0.0) for c in columns for code in codes[c] if code > 0}


def fill_from_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Glucose and BMI of the cleaned records, missing ones predicted from the other attributes.

    Writes the fits, for scoring to reuse, and a report: the squared error of
    these fills and of means on known values hidden at random.
    """
    out, measures = fresh_dir(spark, "fill_from_attributes"), ("avg_glucose_level", "bmi")
    records = cut_lineage(labelled_current(spark, tables_dir).select(*CLEANING_INPUTS))
    table = cut_lineage(prepare.fit_cleaning(records).transform(records).select(
        F.col(SPEC.key).alias("id"), "age", "hypertension", "indexedWork", "indexedSmoking", *measures))
    means = table.agg(F.avg("age").alias("age"), F.avg("hypertension").alias("hypertension")).first().asDict()
    names = {"intercept": F.lit(1.0)} | {
        c: F.coalesce(c, F.lit(means[c]), F.lit(0.0)).cast("double") for c in means} | code_columns(table)
    inputs = list(names.values())

    filled = fills.fit_fills(table, measures, inputs)
    terms = [*names, "other_measure"]
    spark.createDataFrame([(m, t, float(k)) for m, c in zip(measures, filled.coefficients) for t, k in zip(terms, c)],
                          "measure string, term string, coefficient double").write.parquet(f"{out}/fits")

    hidden = cut_lineage(table.select("*", *(F.when(unit_draw(f"hide {m}", 0, "id") < HIDDEN, fills.known(m)).alias(f"true_{m}")
                                             for m in measures)).withColumns(
        {m: F.when(F.col(f"true_{m}").isNull(), fills.known(m)) for m in measures}), "hidden")
    tried = fills.fit_fills(hidden, measures, inputs)
    plain = hidden.agg(*(F.avg(m).alias(m) for m in measures)).first()
    hidden.select(*(f"true_{m}" for m in measures), *(p.alias(f"fill_{m}") for m, p in zip(measures, tried.predicted()))).agg(
        F.array(*(F.struct(
            F.lit(m).alias("measure"), F.count(f"true_{m}").alias("hidden_values"),
            F.avg(F.pow(F.col(f"fill_{m}") - F.col(f"true_{m}"), 2)).alias("error_of_fills"),
            F.avg(F.pow(F.lit(plain[m]) - F.col(f"true_{m}"), 2)).alias("error_of_means")) for m in measures)).alias("r")
    ).select(F.inline("r")).write.parquet(f"{out}/report")

    glucose, bmi = filled.fill()
    return write_table(table.select(
        "id", glucose.alias("agl2"), bmi.alias("bmi2"), fills.known("avg_glucose_level").isNull().alias("glucose_filled"),
        fills.known("bmi").isNull().alias("bmi_filled")), f"{out}/filled")


def adjusted_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each attribute changes the rate of stroke when all others are equal, with robust standard errors."""
    clean = cut_lineage(models.complete_rows(fitted_cleaning(spark, tables_dir)[1]))
    terms = {"intercept": F.lit(1.0)} | {c: F.col(c) for c in ("age", "hypertension", "agl2", "bmi2")} | code_columns(clean)
    names = list(terms)
    found = factors.triangular_factors(clean, [*terms.values(), F.col("stroke")]).get(0)
    rows = {name: (None, None) for name in names}
    if found is not None:
        kept = factors.independent(found[:, :-1])
        size = np.linalg.norm(found[:, kept], axis=0)
        left, right = np.linalg.qr(found[:, kept] / size)
        fit = np.linalg.solve(right, left.T @ found[:, -1]) / size
        residual = F.col("stroke") - sum((terms[names[k]] * F.lit(float(c)) for k, c in zip(kept, fit)), F.lit(0.0))
        spread = factors.triangular_factors(clean, [residual * terms[names[k]] / F.lit(float(s)) for k, s in zip(kept, size)])[0]
        errors = np.linalg.norm(np.linalg.solve(right, np.linalg.solve(right.T, spread.T)), axis=1) / size
        rows |= {names[k]: (float(c), float(e)) for k, c, e in zip(kept, fit, errors)}
    return spark.createDataFrame([(name, i, *rows[name]) for i, name in enumerate(names)],
                                 "term string, position int, coefficient double, std_error double")


#: Attributes that are cut into bins; every value of the others is a bin.
MEASURED = ("age", "avg_glucose_level", "bmi")


def choose_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten attributes, ranked by what each still tells about stroke beside those ranked before it."""
    records = cut_lineage(labelled_current(spark, tables_dir).select("stroke", *ATTRIBUTES), "labelled")
    cuts = selection.description_length_cuts(records, MEASURED)
    bins = {c: selection.binned(c, cuts[c]) if c in cuts else F.coalesce(
        norm(c) if c in CATEGORICALS else F.col(c).cast("string"), F.lit("missing")) for c in ATTRIBUTES}
    counts = selection.pair_counts(records.select("stroke", *(b.alias(c) for c, b in bins.items())), ATTRIBUTES)
    return spark.createDataFrame(selection.ranked_features(counts, ATTRIBUTES),
                                 "column_name string, rank int, bins int, relevance double, score double")


def subgroup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many strokes and healthy persons the tree recognises in every group of people, on untouched records."""
    clean, test = untouched_holdout(spark, tables_dir)
    tree = models.fit_model(cut_lineage(rebalanced_from(clean, SMOTE)), models.decision_tree())
    scored = models.score(tree, test, keep=["id", F.col("stroke").alias("label")])
    people = labelled_current(spark, tables_dir).select(F.col(SPEC.key).alias("id"), "site_id", "age", *CATEGORICALS)
    groups = {c: F.coalesce(norm(c), F.lit("missing")) for c in CATEGORICALS} | {
        "age": (10 * F.floor(F.col("age") / 10)).cast("string"), "site_id": F.col("site_id").cast("string")}
    entries = F.array(*[F.struct(F.lit(c).alias("attribute"), v.alias("value")) for c, v in groups.items()])
    found = scored.join(people, "id").select("label", "prediction", F.inline(entries)).groupBy("attribute", "value").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"), *class_metrics())
    low, high = wilson_interval(F.col("positive_accuracy"), F.col("positives"))
    return found.select("attribute", "value", "test_rows", "positives", "positive_accuracy", "negative_accuracy",
                        low.alias("positive_low"), high.alias("positive_high"))


def wilson_interval(share: Column, n: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Bounds of a share over ``n`` rows; NULL over none."""
    centre, whole = share + z * z / (2 * n), 1 + z * z / n
    half = z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    return tuple(F.when(n > 0, (centre + sign * half) / whole) for sign in (-1, 1))
