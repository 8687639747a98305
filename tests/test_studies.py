"""Studies of the models, monthly deliveries and request drift."""

from __future__ import annotations

import numpy as np
import pytest
from rareclass.operators import drift, models
from rareclass.plans import records
from rareclass.session import fresh_dir
from tests.conftest import rows_of_spark


def test_deliveries_merge_into_one_table(spark, sf0001):
    folder = fresh_dir(spark, "test_deliveries")
    log = sorted(records.merge_deliveries(spark, sf0001, folder).collect())
    held, rows = 0, 0
    for r in log:
        held, rows = held + r["new_records"], rows + r["received_rows"]
        assert r["table_records"] == held
    assert rows == records.health_records(spark, sf0001).count()
    assert sum(r["updated_records"] for r in log) > 0
    once = rows_of_spark(records.upsert_health_records(spark, sf0001).select("record_id", "updated_at", "bmi"))
    again = records.upsert_health_records(spark, sf0001, folder).select("record_id", "updated_at", "bmi")
    assert rows_of_spark(again) == once and len(once) == held


def test_no_shift_without_values(spark):
    incoming = spark.createDataFrame([("a", None, " "), ("b", 1.0, "x")], "month string, size double, kind string")
    reference = spark.createDataFrame([(2.0, "x"), (None, None)], "size double, kind string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in drift.column_shift(
        incoming, reference, "month", ["size"], ["kind"], []).collect()}
    assert got == {("a", "size"): (1, 1.0, 0.5, None), ("a", "kind"): (1, 1.0, 0.5, None),
                   ("b", "size"): (1, 0.0, 0.5, 1.0), ("b", "kind"): (1, 0.0, 0.5, 0.0)}
