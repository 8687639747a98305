"""Text normalisation of categorical values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c: Column | str) -> Column:
    """Trim, collapse inner whitespace runs to one space and lower-case.

    An empty result becomes NULL, so that case and spacing variants of a
    category fall together and a blank field counts as missing.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(s)


def norm_sql(column: str) -> str:
    """The same normalisation as a Spark SQL expression, for SQL stages."""
    return f"nullif(lower(trim(regexp_replace({column}, '\\\\s+', ' '))), '')"
