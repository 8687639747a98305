"""Confidence intervals of accuracies and of their differences between models, by resampling.

Test rows that agree in label and in all models' predictions are
interchangeable.  Drawing rows with replacement therefore is the same as drawing
how many come from each of these few kinds, so one count of the kinds replaces
all passes over the rows, however many resamples there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np

RESAMPLES = 20_000
METRICS = {"accuracy": None, "positive_accuracy": 1, "negative_accuracy": 0}


def metric_intervals(counts: Mapping[tuple[int, ...], int], models: Sequence[str], resamples: int = RESAMPLES,
                     seed: int = 0) -> list[tuple[str, str, float | None, float | None, float | None]]:
    """Rows of metric, model or ``a - b``, value, and its 2.5th and 97.5th percentile over the resamples.

    ``counts`` maps a label and the predictions of ``models`` to the number of
    test rows that have them.  A metric without rows is None.
    """
    kinds = np.array(sorted(counts), dtype=int).reshape(-1, 1 + len(models))
    rows = np.array([counts[tuple(k)] for k in kinds.tolist()], dtype=np.int64)
    drawn = np.random.default_rng(seed).multinomial(rows.sum(), rows / max(rows.sum(), 1), resamples) if len(rows) else \
        np.zeros((resamples, 0), dtype=np.int64)
    every = np.concatenate([rows[None], drawn])      # the rows themselves come first
    out = []
    for metric, label in METRICS.items():
        among = np.ones(len(kinds), dtype=bool) if label is None else kinds[:, 0] == label
        total = every[:, among].sum(1)
        values = {}
        for i, model in enumerate(models, 1):
            hits = every[:, among & (kinds[:, i] == kinds[:, 0])].sum(1)
            values[model] = np.where(total > 0, hits / np.maximum(total, 1), np.nan)
        values |= {f"{a} - {b}": values[a] - values[b] for a, b in combinations(sorted(models), 2)}
        for name, found in values.items():
            if np.isnan(found[0]):
                out.append((metric, name, None, None, None))
            else:
                out.append((metric, name, float(found[0]), *map(float, np.nanpercentile(found[1:], [2.5, 97.5]))))
    return out
