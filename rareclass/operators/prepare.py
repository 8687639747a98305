"""Cleaning and encoding of health records into the six-feature table.

The fitted state lives in stock MLlib stages, so it is saved with a model and
reused at scoring time:

* a SQL stage normalises ``work_type`` and ``smoking_status`` (trim, single
  spaces, lower case, blank as NULL) and fills a missing smoking status with
  ``never smoked``;
* one multi-column ``StringIndexer`` codes both by falling frequency, ties
  alphabetical, with NULL and unseen values at the extra code n;
* an ``Imputer`` replaces NULL and NaN glucose and BMI by their means.

Fitting runs distributed aggregations; only the code lists and two means
reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.text import norm_sql
from rareclass.operators.profile import long_categories
from rareclass.spec import FEATURES, SMOKING_FILL

NORMALISE_SQL = (
    "SELECT *, "
    f"{norm_sql('work_type')} AS work_norm, "
    f"coalesce({norm_sql('smoking_status')}, '{SMOKING_FILL}') AS smoking_norm "
    "FROM __THIS__"
)

CLEAN_COLUMNS = ("id", "stroke") + FEATURES


def cleaning_pipeline() -> Pipeline:
    """Unfitted normalise, index and impute stages."""
    return Pipeline(stages=[
        SQLTransformer(statement=NORMALISE_SQL),
        StringIndexer(inputCols=["work_norm", "smoking_norm"],
                      outputCols=["indexedWork", "indexedSmoking"],
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        Imputer(inputCols=["avg_glucose_level", "bmi"], outputCols=["agl2", "bmi2"],
                strategy="mean"),
    ])


def fit_cleaning(records: DataFrame) -> PipelineModel:
    """Fit codes and means on current labelled records."""
    return cleaning_pipeline().fit(records)


def clean_table(model: PipelineModel, records: DataFrame, key: str = "record_id") -> DataFrame:
    """Apply fitted cleaning and keep ``id, stroke`` and the six features as doubles."""
    out = model.transform(records)
    return out.select(
        F.col(key).alias("id"), F.col("stroke").cast("int").alias("stroke"),
        F.col("age").cast("double").alias("age"),
        F.col("hypertension").cast("double").alias("hypertension"),
        "indexedWork", "agl2", "bmi2", "indexedSmoking",
    )


def code_table(records: DataFrame, columns: Sequence[str], fill: dict | None = None) -> DataFrame:
    """Frequency-ordered code table of categorical columns, as the indexers fit it.

    One row per column and normalised non-null value: its row count and its
    code, 0 for the most frequent value, ties by ascending value.  ``fill``
    maps a column to the value a missing entry takes before counting.
    """
    long = long_categories(records, columns)
    if fill:
        filled = F.coalesce(F.col("value"), F.col("_fill"))
        fills = F.create_map(*[x for c, v in fill.items() for x in (F.lit(c), F.lit(v))])
        long = long.withColumn("_fill", fills[F.col("column_name")]).withColumn("value", filled)
    counts = (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    )
    # The table holds one row per distinct value: a window over it is cheap.
    w = Window.partitionBy("column_name").orderBy(F.col("row_count").desc(), F.col("value"))
    return counts.select(
        "column_name", "value", (F.row_number().over(w) - 1).cast("double").alias("code"),
        "row_count",
    )


def mean_fill_stats(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: the mean of values that are neither NULL nor NaN, and how
    many rows are NULL or NaN.  A column without a usable value fails the job."""
    entries = []
    for c in columns:
        usable = F.when(~F.isnan(F.col(c)), F.col(c))
        mean = F.avg(usable)
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            F.when(mean.isNull(), F.raise_error(F.lit(f"no usable value to average in {c}")))
            .otherwise(mean).cast("double").alias("mean"),
            F.count(F.when(F.col(c).isNull() | F.isnan(F.col(c)), 1)).alias("replaced"),
        ))
    return records.agg(F.array(*entries).alias("s")).select(F.inline("s"))


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES,
                      out: str = "features") -> DataFrame:
    """Pack features into one ordered array of doubles; a NULL becomes NaN,
    as a vector assembler set to keep invalid values does."""
    arr = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in features])
    return df.withColumn(out, arr)


def standardize(df: DataFrame, features: Sequence[str], key: str = "id",
                prefix: str = "z_") -> DataFrame:
    """z-scores with the sample deviation of each feature's non-null values.

    The means and deviations are fitted statistics (two numbers per feature)
    and come to the Spark driver as a scaler's would; a constant column or
    an undefined deviation gives 0 for every non-null value, and NULL stays NULL.
    """
    stats = df.agg(*[x for f in features for x in (
        F.avg(f).alias(f"m_{f}"),
        F.when(F.min(f) < F.max(f), F.stddev_samp(f)).alias(f"s_{f}"))]).first()
    cols = [F.col(key)]
    for f in features:
        m, s = stats[f"m_{f}"], stats[f"s_{f}"]
        c = F.col(f).cast("double")
        if m is None:
            z = F.lit(None).cast("double")
        elif s is None or s == 0 or s != s:
            z = F.when(c.isNotNull(), F.lit(0.0))
        else:
            z = (c - F.lit(m)) / F.lit(s)
        cols.append(z.alias(prefix + f))
    return df.select(*cols)
