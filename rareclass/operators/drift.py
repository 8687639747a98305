"""How far groups of incoming rows differ from a reference table, column by column.

Both sides are counted by value first, so what is compared grows with the
distinct values of a column and not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.text import norm
from rareclass.operators.ranks import running_counts


def value_counts(rows: DataFrame, keys: Sequence[str], measures: Sequence[str], texts: Sequence[str],
                 codes: Sequence[str]) -> DataFrame:
    """Rows per ``keys``, ``column_name`` and value.

    Measures are counted by ``number``; texts (normalised) and codes by
    ``text``.  Null, NaN and blank values have neither.
    """
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    entries = [(c, F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), text) for c in measures]
    entries += [(c, number, norm(c)) for c in texts] + [(c, number, F.col(c).cast("string")) for c in codes]
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), x.alias("number"), t.alias("text"))
                       for c, x, t in entries])
    return rows.select(*keys, F.inline(values)).groupBy(*keys, "column_name", "number", "text").agg(
        F.count(F.lit(1)).alias("n"))


def column_shift(incoming: DataFrame, reference: DataFrame, group: str, measures: Sequence[str],
                 texts: Sequence[str], codes: Sequence[str]) -> DataFrame:
    """Per ``group`` of incoming rows and column: rows, missing rates and ``shift`` (0 to 1).

    The shift of a measure is the greatest distance between the two cumulative
    distributions; that of other columns is half the summed difference of the
    values' shares.  Missing values don't take part, and a side without any
    value gives NULL.
    """
    new = value_counts(incoming, [group], measures, texts, codes)
    old = value_counts(reference, [], measures, texts, codes)
    value = [group, "column_name", "number", "text"]
    both = new.select(*value, "n", F.lit(0).cast("bigint").alias("m")).unionByName(
        new.select(group, "column_name").distinct().join(old, "column_name").select(
            *value, F.lit(0).cast("bigint").alias("n"), F.col("n").alias("m"))
    ).groupBy(*value).agg(F.sum("n").alias("n"), F.sum("m").alias("m"))

    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    counts = running_counts(both.select(
        F.struct(group, "column_name").alias("column_name"), F.struct("number", "text").alias("value"), "n", "m",
        *(F.when(present, F.col(c)).otherwise(0).alias(f"present_{c}") for c in ("n", "m"))), ["present_n", "present_m"])
    # One row per group and column.
    totals = F.broadcast(counts.groupBy("column_name").agg(
        *(F.sum(c).alias(f"all_{c}") for c in ("n", "m", "present_n", "present_m"))))

    def apart(prefix: str) -> F.Column:
        """How far the two sides' shares of the counts with this prefix lie apart."""
        return F.abs(F.try_divide(f"{prefix}present_n", "all_present_n") - F.try_divide(f"{prefix}present_m", "all_present_m"))

    compared = counts.join(totals, "column_name").groupBy("column_name", "all_n", "all_m", "all_present_n", "all_present_m").agg(
        F.max(apart("upto_")).alias("farthest"), (F.sum(apart("")) / 2).alias("differs"))
    return compared.select(
        f"column_name.{group}", "column_name.column_name", F.col("all_n").alias("requests"),
        F.try_divide(F.col("all_n") - F.col("all_present_n"), F.col("all_n")).alias("missing_rate"),
        F.try_divide(F.col("all_m") - F.col("all_present_m"), F.col("all_m")).alias("record_missing_rate"),
        F.when(F.col("column_name.column_name").isin(*measures), F.col("farthest")).otherwise(
            F.when(F.col("differs") > 1, 1.0).otherwise(F.col("differs"))).alias("shift"))
