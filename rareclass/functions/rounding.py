"""Decimal rounding of doubles, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column | str, scale: int) -> Column:
    """Round to ``scale`` places, half away from zero, on the shortest decimal form.

    Spark's ``round`` on a double works on the value's shortest decimal
    representation, so 1.005 rounds to 1.01 as a person would expect.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, scale).cast("double")
