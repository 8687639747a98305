"""Filling two measures from a person's other attributes and from each other.

Each measure is predicted by least squares from the attributes and the other
measure, whose gaps are filled in turn (chained equations).  A fill is linear in
the known values of its row, so the triangular factor of each pattern of gaps
stands for all its rows: one pass over the table suffices, and the fits repeat on
these small factors until they settle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.operators.factors import triangular_factors

MOST_REPEATS = 10_000


def known(c: str) -> Column:
    """The value of a column that is neither NULL nor NaN, else NULL."""
    return F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))


@dataclass(frozen=True)
class ChainedFills:
    """Coefficients of both measures: of every input, and of the other measure."""

    measures: tuple[str, str]
    inputs: tuple[Column, ...]
    coefficients: tuple[np.ndarray, np.ndarray]

    def predicted(self) -> tuple[Column, Column]:
        """Each measure as predicted from the inputs and the other one, known or filled."""
        first, second = (sum((x * F.lit(float(k)) for x, k in zip(self.inputs, c)), F.lit(0.0)) for c in self.coefficients)
        by_second, by_first = (float(c[-1]) for c in self.coefficients)
        alone = 1 - by_second * by_first      # both are missing, and each is filled from the other's fill
        a, b = map(known, self.measures)
        return (F.when(b.isNotNull(), first + b * by_second).otherwise((first + second * by_second) / alone),
                F.when(a.isNotNull(), second + a * by_first).otherwise((second + first * by_first) / alone))

    def fill(self) -> tuple[Column, Column]:
        """Both measures, known values as they are."""
        return tuple(F.coalesce(known(m), p) for m, p in zip(self.measures, self.predicted()))


def fit_fills(df: DataFrame, measures: tuple[str, str], inputs: Sequence[Column], settled: float = 1e-12) -> ChainedFills:
    """Fit both measures on ``inputs``, which must be finite numbers, the first of them the intercept.

    Fills start as means.  A measure without any known value isn't predicted: its fills are 0.
    """
    a, b = map(known, measures)
    gaps = F.when(a.isNull(), 1).otherwise(0) + F.when(b.isNull(), 2).otherwise(0)
    nothing = F.lit(0.0)
    found = triangular_factors(df.where(gaps < 3), [*inputs, F.coalesce(a, nothing), F.coalesce(b, nothing)], gaps)
    n = len(inputs)
    whole, only_b, only_a = (found.get(k, np.zeros((0, n + 2))) for k in (0, 1, 2))
    means = df.agg(F.avg(a), F.avg(b)).first()
    fits = [np.array([m or 0.0, *[0.0] * n]) for m in means]

    def fitted(target: int, partly: np.ndarray) -> np.ndarray:
        """Fit measure ``target``; rows of ``partly`` know it, but not the other one, whose fill depends on it."""
        other = 1 - target
        fill = partly[:, :n] @ fits[other][:n] + partly[:, n + target] * fits[other][n]
        x = np.concatenate([np.column_stack([whole[:, :n], whole[:, n + other]]), np.column_stack([partly[:, :n], fill])])
        y = np.concatenate([whole[:, n + target], partly[:, n + target]])
        size = np.linalg.norm(x, axis=0)
        size[size == 0] = 1.0
        return np.linalg.lstsq(x / size, y, rcond=1e-12)[0] / size

    for _ in range(MOST_REPEATS):
        before = np.concatenate(fits)
        for target, partly in ((0, only_a), (1, only_b)):
            if means[target] is not None:
                fits[target] = fitted(target, partly)
        if np.abs(np.concatenate(fits) - before).max() <= settled * max(1.0, np.abs(before).max()):
            break
    return ChainedFills(measures, tuple(inputs), (fits[0], fits[1]))
