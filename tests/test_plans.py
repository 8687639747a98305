"""Physical plans: no Python UDFs, Cartesian products or nested-loop joins,
and per-group top-k through a window group limit."""

from __future__ import annotations

import re

import pytest

from rareclass.operators import neighbors, records
from rareclass.plans import cleaning, correlation, matrix, rebalance
from rareclass.plans import records as record_jobs
from rareclass.spec import FEATURES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    record_jobs.class_rates_by_site, record_jobs.record_quality_violations, record_jobs.category_modes,
    cleaning.standardize_features, correlation.correlation_pairs, matrix.matrix_multiply, matrix.gram_matrix,
    rebalance.smote_samples, rebalance.minority_knn_blocked,
], ids=lambda j: j.__name__)
def test_no_python_or_cartesian_work(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [f for f in FORBIDDEN if f in plan], plan[:2000]


def test_latest_version_and_neighbours_use_group_limits(spark, sf0001):
    cur = records.latest_versions(record_jobs.health_records(spark, sf0001))
    assert "WindowGroupLimit" in _plan(cur)
    clean = rebalance.cleaned_cut(spark, sf0001)
    knn = neighbors.knn_within_blocks(rebalance.blocked_seeds(clean), FEATURES, 5)
    assert "WindowGroupLimit" in _plan(knn)


def test_exact_neighbours_send_no_seeds_through_the_driver(spark, sf0001):
    seeds = neighbors.minority_seeds(rebalance.cleaned_cut(spark, sf0001), FEATURES)
    assert "BroadcastHashJoin" not in _plan(neighbors.knn_exact(seeds, FEATURES, 5, chunk_size=8))
