"""Jobs that clean and encode current labelled records, and profile the result.

The cleaned table C has one row per current record with label 0 or 1:
``id, stroke, age, hypertension, indexedWork, agl2, bmi2, indexedSmoking``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import prepare, profile, records
from rareclass.plans import sql_parts as q
from rareclass.plans.records import SPEC, health_records
from rareclass.session import cut_lineage, fresh_dir
from rareclass.sources.tables import write_table
from rareclass.spec import CATEGORICALS, FEATURES, SMOKING_FILL


def labelled_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.current_labelled(health_records(spark, tables_dir), SPEC)


# Columns the cleaning stages read; free text and other attributes are not carried.
CLEANING_INPUTS = ("record_id", "stroke", "age", "hypertension", "work_type", "smoking_status",
                   "avg_glucose_level", "bmi")


def fitted_cleaning(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit cleaning on current labelled records; return the model and the lazy table C.

    The current records are written once, with only the columns cleaning
    reads, so the version shuffle is not repeated by each fitting pass and by
    the table itself.
    """
    cur = cut_lineage(labelled_current(spark, tables_dir).select(*CLEANING_INPUTS), "current_labelled")
    model = prepare.fit_cleaning(cur)
    return model, prepare.clean_table(model, cur, SPEC.key)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fitted_cleaning(spark, tables_dir)[1]


def clean_encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and encode current labelled records into the six-feature table.

    Writes the table and the fitted cleaning stages (codes and means) to a
    fresh folder under the shared folder, and returns the written table.
    """
    out = fresh_dir(spark, "clean_encode")
    model, table = fitted_cleaning(spark, tables_dir)
    model.write().overwrite().save(f"{out}/cleaning_model")
    return write_table(table, f"{out}/cleaned")


CLEAN_ENCODE_RECORDS_SQL = q.with_clean("SELECT * FROM clean")


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ordered code table of every categorical column."""
    return prepare.code_table(labelled_current(spark, tables_dir), CATEGORICALS,
                              fill={"smoking_status": SMOKING_FILL})


def _codes_sql() -> str:
    parts = []
    for c in CATEGORICALS:
        v = q.norm(c)
        if c == "smoking_status":
            v = f"coalesce({v}, '{SMOKING_FILL}')"
        parts.append(
            f"SELECT '{c}' AS column_name, v AS value, "
            f"CAST(row_number() OVER (ORDER BY count(*) DESC, v) - 1 AS DOUBLE) AS code, "
            f"count(*) AS row_count FROM (SELECT {v} AS v FROM lab) WHERE v IS NOT NULL GROUP BY v"
        )
    return q.with_current(" UNION ALL ".join(parts), q.LABELLED)


CATEGORY_CODES_SQL = _codes_sql()


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill means of glucose and BMI and how many values each replaces."""
    return prepare.mean_fill_stats(labelled_current(spark, tables_dir), ["avg_glucose_level", "bmi"])


IMPUTE_MEAN_SQL = q.with_current(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, avg({q.usable(c)}) AS mean, "
        f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS replaced FROM lab"
        for c in ("avg_glucose_level", "bmi")
    ),
    q.LABELLED,
)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six features of each cleaned row packed into one ordered array."""
    return prepare.assemble_features(cleaned(spark, tables_dir)).select("id", "stroke", "features")


ASSEMBLE_FEATURES_SQL = q.with_clean(
    "SELECT id, stroke, [" + ", ".join(f"coalesce({f}, 'NaN'::DOUBLE)" for f in FEATURES)
    + "] AS features FROM clean"
)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of the six features of every cleaned row."""
    return prepare.standardize(cleaned(spark, tables_dir), FEATURES)


STANDARDIZE_FEATURES_SQL = q.with_clean(
    "SELECT id, " + ", ".join(
        f"CASE WHEN {f} IS NULL THEN NULL WHEN coalesce(s_{f}, 0) = 0 THEN 0.0 "
        f"ELSE ({f} - m_{f}) / s_{f} END AS z_{f}" for f in FEATURES
    ) + " FROM clean, (SELECT " + ", ".join(
        f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in FEATURES
    ) + " FROM clean)"
)


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation and range of each feature of C."""
    return profile.feature_summary(cleaned(spark, tables_dir), FEATURES)


FEATURE_SUMMARY_SQL = q.with_clean(
    " UNION ALL ".join(
        f"SELECT '{f}' AS feature, count({f}) AS n, avg({f}) AS mean, stddev_samp({f}) AS stddev, "
        f"min({f}) AS min, max({f}) AS max FROM clean" for f in FEATURES
    )
)

QUANTILE_FEATURES = ("age", "agl2", "bmi2")
QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of age, glucose and BMI of C (rank error below 0.1%)."""
    return profile.approx_quantiles(cleaned(spark, tables_dir), QUANTILE_FEATURES, QUANTILES)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """The first ``n`` cleaned rows by id (a top-n per partition, then one merge)."""
    return cleaned(spark, tables_dir).orderBy("id").limit(n)


PREVIEW_ROWS_SQL = q.with_clean("SELECT * FROM clean ORDER BY id LIMIT 30")
