"""Profiles of record tables: NULL counts, class counts and rates, distinct
counts, feature summaries, quantiles and rule violations.

Each profile is one aggregation with partial (map-side) aggregation, so a hot
group, such as a site that reports a large share of all rows, is pre-reduced
in every input partition before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.text import norm


def null_profile(df: DataFrame) -> DataFrame:
    """Exactly one row: per column, the number of rows where it is NULL.

    NaN and empty strings are values, not NULL.  An empty input gives zeros.
    """
    return df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])


def class_counts(df: DataFrame, label: str = "stroke") -> DataFrame:
    """Rows per label value; a NULL label forms a group with count 0,
    because ``count(label)`` skips NULLs."""
    return df.groupBy(label).agg(F.count(label).alias("labelCount"))


def class_rates(df: DataFrame, by: str, label: str = "stroke", positive: int = 1) -> DataFrame:
    """Per group: labelled rows, positive rows and the positive rate."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("records"),
             F.count(F.when(F.col(label) == positive, 1)).alias("positives"))
        .withColumn("positive_rate", F.col("positives") / F.col("records"))
    )


def approx_distinct_by(df: DataFrame, by: str, of: str, rsd: float = 0.01,
                       exact_below: int = 200, name: str = "approx_records") -> DataFrame:
    """Estimated distinct ``of`` values per ``by`` group, with HyperLogLog++.

    Groups whose estimate is below ``exact_below`` are recounted exactly: they
    hold few rows, so the exact recount over them is cheap, and sketches are
    least reliable there.  The recount is a semi-join with the small groups.
    """
    est = df.groupBy(by).agg(F.approx_count_distinct(of, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(by)
    exact = (
        df.select(by, of).join(small, by, "left_semi")
        .groupBy(by).agg(F.count_distinct(of).alias("_exact"))
    )
    return (
        est.join(exact, by, "left")
        .select(by, F.coalesce("_exact", "_est").cast("bigint").alias(name))
    )


def long_categories(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot categorical columns to ``(column_name, value)`` rows, with each
    value normalised (trimmed, single-spaced, lower-case, blank as NULL)."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), norm(c).alias("value")) for c in columns
    ])
    return df.select(*keep, F.inline(entries))


def category_rates(df: DataFrame, columns: Sequence[str], label: str = "stroke",
                   positive: int = 1) -> DataFrame:
    """Per categorical column and normalised value (NULL is a group of its
    own): records, positives and the positive rate."""
    long = long_categories(df, columns, keep=[label])
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("records"),
             F.count(F.when(F.col(label) == positive, 1)).alias("positives"))
        .withColumn("positive_rate", F.col("positives") / F.col("records"))
    )


def category_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per categorical column: the most frequent normalised non-null value and
    its count; ties go to the lowest value.  A column without values gives a
    NULL mode and count 0."""
    counts = (
        long_categories(df, columns).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    # The most frequent value: order by count descending, then value ascending.
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("m")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(best, "column_name", "left")
        .select("column_name", F.col("m.value").alias("mode_value"),
                F.coalesce(F.col("m.n"), F.lit(0)).cast("bigint").alias("mode_count"))
    )


def feature_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: count of non-null values, mean, sample deviation, min, max."""
    aggs = []
    for f in features:
        aggs.append(F.struct(
            F.lit(f).alias("feature"), F.count(f).alias("n"), F.avg(f).alias("mean"),
            F.stddev_samp(f).alias("stddev"), F.min(f).cast("double").alias("min"),
            F.max(f).cast("double").alias("max"),
        ))
    return df.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def approx_quantiles(df: DataFrame, features: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per feature and probability, an approximate percentile (a Greenwald-Khanna
    sketch merged across partitions); rank error is at most 1/accuracy of n."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    # A feature without values gives NULL at every probability.
    nulls = F.array(*[F.lit(None).cast("double") for _ in probabilities])
    cols = []
    for f in features:
        cols.append(F.struct(
            F.lit(f).alias("feature"),
            F.coalesce(F.percentile_approx(F.col(f), probs, accuracy).cast("array<double>"), nulls).alias("values"),
        ))
    wide = df.agg(F.array(*cols).alias("q")).select(F.inline("q"))
    return wide.select(
        "feature",
        F.inline(F.arrays_zip(probs.alias("quantile"), F.col("values").alias("value"))),
    ).select("feature", "quantile", F.col("value").cast("double").alias("value"))
