"""Correlation jobs over the eleven coded record columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import correlation, ranks, records
from rareclass.plans import sql_parts as q
from rareclass.plans.records import SPEC, health_records
from rareclass.session import cut_lineage
from rareclass.spec import NUMERICS, REPORT_CODES, REPORT_COLUMNS

NUMBER_COLUMNS = NUMERICS + ("stroke",)


def coded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records with the five categoricals frequency coded (NULL gets n)."""
    cur = cut_lineage(records.current_records(health_records(spark, tables_dir), SPEC)
                      .select(*REPORT_CODES, *NUMBER_COLUMNS))
    return correlation.frequency_codes(cur, REPORT_CODES)


def _missing_as_zero(df: DataFrame) -> DataFrame:
    return df.select(*[
        (F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(0.0)).otherwise(F.col(c).cast("double"))
         if c in NUMBER_COLUMNS else F.col(c)).alias(c)
        for c in REPORT_COLUMNS
    ])


def _missing_as_mean(df: DataFrame) -> DataFrame:
    """Replace NULL and NaN numbers by their column means (fitted statistics)."""
    means = df.agg(*[F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(c)
                     for c in NUMBER_COLUMNS]).first()
    return df.select(*[
        (F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), F.lit(means[c]).cast("double"))
         .otherwise(F.col(c).cast("double"))
         if c in NUMBER_COLUMNS else F.col(c)).alias(c)
        for c in REPORT_COLUMNS
    ])


def correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the eleven coded columns, missing numbers as 0."""
    return correlation.correlation_pairs(_missing_as_zero(coded_records(spark, tables_dir)), REPORT_COLUMNS)


def correlation_pairs_mean_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations with missing numbers replaced by column means."""
    return correlation.correlation_pairs(_missing_as_mean(coded_records(spark, tables_dir)), REPORT_COLUMNS)


def correlation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven-by-eleven correlation table, rounded to two places."""
    return correlation.correlation_table(correlation_pairs(spark, tables_dir), REPORT_COLUMNS, 2)


def rank_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation (Spearman's) of every pair of the eleven coded columns, missing numbers as column means."""
    filled = cut_lineage(_missing_as_mean(coded_records(spark, tables_dir)), "filled")
    return correlation.correlation_pairs(ranks.with_midranks(filled, REPORT_COLUMNS), REPORT_COLUMNS)


def _coded_sql(fill: str, ranked: bool = False) -> str:
    ctes = [q.CURRENT]
    for src, dst in REPORT_CODES.items():
        ctes.append(
            f"k_{dst} AS (SELECT v, row_number() OVER (ORDER BY count(*) DESC, v) - 1 AS code "
            f"FROM (SELECT {q.norm(src)} AS v FROM cur) WHERE v IS NOT NULL GROUP BY v)"
        )
    joins = " ".join(f"LEFT JOIN k_{dst} ON {q.norm(src)} = k_{dst}.v" for src, dst in REPORT_CODES.items())
    codes = ", ".join(
        f"CAST(coalesce(k_{dst}.code, (SELECT count(*) FROM k_{dst})) AS DOUBLE) AS {dst}"
        for src, dst in REPORT_CODES.items()
    )
    if fill == "zero":
        nums = ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}"
                         for c in NUMBER_COLUMNS)
        ctes.append(f"coded AS (SELECT {codes}, {nums} FROM cur {joins})")
    else:
        ctes.append("mn AS (SELECT " + ", ".join(
            f"avg(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS m_{c}"
            for c in NUMBER_COLUMNS) + " FROM cur)")
        nums = ", ".join(
            f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN m_{c} ELSE CAST({c} AS DOUBLE) END AS {c}"
            for c in NUMBER_COLUMNS)
        ctes.append(f"coded AS (SELECT {codes}, {nums} FROM cur {joins}, mn)")
    if ranked:
        ctes.append("ranked AS (SELECT " + ", ".join(
            f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2 AS {c}" for c in REPORT_COLUMNS)
            + " FROM coded)")
    table = "ranked" if ranked else "coded"
    pairs = []
    for a in REPORT_COLUMNS:
        for b in REPORT_COLUMNS:
            v = "1.0" if a == b else (
                f"CASE WHEN stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL "
                f"ELSE covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")
            src = "" if a == b else f" FROM {table}"
            pairs.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {v} AS corr{src}")
    return "WITH " + ",\n".join(ctes) + "\n" + " UNION ALL ".join(pairs)


CORRELATION_PAIRS_SQL = _coded_sql("zero")
CORRELATION_PAIRS_MEAN_FILLED_SQL = _coded_sql("mean")
RANK_CORRELATIONS_SQL = _coded_sql("mean", ranked=True)
CORRELATION_REPORT_SQL = (
    "WITH p AS (" + CORRELATION_PAIRS_SQL + ")\nSELECT col_a AS feature, " + ", ".join(
        f"CAST(round(max(corr) FILTER (WHERE col_b = '{c}'), 2) AS DOUBLE) AS {c}" for c in REPORT_COLUMNS
    ) + " FROM p GROUP BY col_a"
)
