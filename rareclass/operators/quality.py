"""Rule checks on health records: one row per record and failing column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.functions.text import norm

# Allowed normalised values of each categorical column.
ALLOWED_CATEGORIES = {
    "gender": ("female", "male", "other"),
    "ever_married": ("yes", "no"),
    "work_type": ("private", "self-employed", "govt_job", "never_worked", "children"),
    "Residence_type": ("urban", "rural"),
    "smoking_status": ("never smoked", "formerly smoked", "smokes"),
}

# Inclusive plausible ranges of numeric columns.
NUMERIC_RANGES = {
    "age": (0.0, 120.0),
    "bmi": (10.0, 100.0),
    "avg_glucose_level": (40.0, 400.0),
}
FLAG_COLUMNS = ("hypertension", "heart_disease", "stroke")

# Columns that must not be missing; smoking_status may be.
REQUIRED = ("age", "hypertension", "heart_disease", "avg_glucose_level", "bmi", "stroke",
            "gender", "ever_married", "work_type", "Residence_type")

CHECK_ORDER = ("age", "hypertension", "heart_disease", "avg_glucose_level", "bmi", "stroke",
               "gender", "ever_married", "work_type", "Residence_type", "smoking_status")


def _rule(column: str) -> Column:
    c = F.col(column)
    missing = c.isNull()
    if column == "bmi":
        missing = missing | F.isnan(c)
    if column not in REQUIRED:
        missing = F.lit(False)
    if column in NUMERIC_RANGES:
        lo, hi = NUMERIC_RANGES[column]
        bad = (c < lo) | (c > hi)
    elif column in FLAG_COLUMNS:
        bad = ~c.isin(0, 1)
    else:
        bad = F.lit(False)
    if column in ALLOWED_CATEGORIES:
        unknown = c.isNotNull() & ~F.coalesce(norm(c), F.lit("")).isin(*ALLOWED_CATEGORIES[column])
    else:
        unknown = F.lit(False)
    return (F.when(missing, "missing")
            .when(F.coalesce(bad, F.lit(False)), "out_of_range")
            .when(F.coalesce(unknown, F.lit(False)), "unknown_category"))


def rule_violations(records: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record and column that breaks a rule, naming the first rule
    that applies: missing, out_of_range or unknown_category.

    Case and spacing of categories never count; a blank one is unknown.  NaN compares above every
    number, so a NaN age or glucose reads as out of range.
    """
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), _rule(c).alias("rule")) for c in CHECK_ORDER
    ])
    return (
        records.select(F.col(key).alias("record_id"), F.inline(checks))
        .where(F.col("rule").isNotNull())
    )
