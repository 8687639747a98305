"""Normalisation, hash draws, rounding, record versions and profiles."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from rareclass.functions.draws import hash32, hash32_sql, unit_draw
from rareclass.functions.rounding import round_half_away
from rareclass.functions.text import norm
from rareclass.operators import profile, quality, records


def test_norm_trims_collapses_and_lowers(spark):
    df = spark.createDataFrame([("  Self-employed ",), ("never   smoked",), ("",), ("   ",), (None,)], "v string")
    got = [r[0] for r in df.select(norm("v")).collect()]
    assert got == ["self-employed", "never smoked", None, None, None]


def test_hash_matches_duckdb_and_draws_are_units(spark):
    df = spark.range(0, 200).select(F.col("id"), (F.col("id") % 7).alias("s"))
    rows = df.select("id", "s", hash32("gap", 0, "id", "s").alias("h"),
                     unit_draw("gap", 0, "id", "s").alias("u")).collect()
    con = duckdb.connect()
    sql = f"SELECT id, s, {hash32_sql('gap', 0, 'id', 's')} AS h FROM (SELECT range AS id, range % 7 AS s FROM range(0, 200))"
    want = {(a, b): h for a, b, h in con.execute(sql).fetchall()}
    for r in rows:
        assert want[(r["id"], r["s"])] == r["h"]
        assert 0.0 <= r["u"] < 1.0


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.5,), (2.5,), (-2.5,), (1.005,), (0.285,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 0)).collect()][:3] == [1.0, 3.0, -3.0]
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()][3:] == [1.01, 0.29]


def _versions(spark):
    t = dt.datetime
    rows = [
        (1, t(2024, 1, 1), t(2024, 1, 2), 0),
        (1, t(2024, 1, 1), t(2024, 1, 3), 0),   # an exact re-send
        (1, t(2024, 2, 1), t(2024, 2, 2), 1),   # a correction
        (2, t(2024, 3, 1), t(2024, 3, 9), None),
        (2, t(2024, 1, 1), t(2024, 3, 10), 1),  # an older version arriving late
        (3, t(2024, 1, 5), t(2024, 1, 5), 0),
    ]
    return spark.createDataFrame(rows, "record_id long, updated_at timestamp, ingested_at timestamp, stroke int")


def test_latest_versions_keep_newest_and_ignore_late_old(spark):
    got = {r["record_id"]: r["updated_at"] for r in records.latest_versions(_versions(spark)).collect()}
    assert got == {1: dt.datetime(2024, 2, 1), 2: dt.datetime(2024, 3, 1), 3: dt.datetime(2024, 1, 5)}


def test_merge_is_idempotent_and_order_free(spark):
    df = _versions(spark)
    once = records.merge_latest(None, df)
    twice = records.merge_latest(once, df)
    late_first = records.merge_latest(records.merge_latest(None, df.where("record_id = 2 AND stroke = 1")),
                                      df.where("NOT (record_id = 2 AND stroke <=> 1)"))
    key = lambda d: sorted((r["record_id"], r["updated_at"]) for r in d.collect())
    assert key(once) == key(twice) == key(late_first)


def test_version_counts(spark):
    rows = {r["record_id"]: r for r in records.version_counts(_versions(spark)).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["rows"], rows[1]["versions"], rows[1]["copies"], rows[1]["label_changed"]) == (3, 2, 1, True)
    assert (rows[2]["rows"], rows[2]["versions"], rows[2]["copies"], rows[2]["label_changed"]) == (2, 2, 0, False)


def test_null_profile_counts_nulls_not_nan_and_empty_gives_zeros(spark):
    df = spark.createDataFrame([(None, float("nan"), ""), (1, None, None)], "a int, b double, c string")
    assert profile.null_profile(df).collect()[0].asDict() == {"a": 1, "b": 1, "c": 1}
    empty = df.where("false")
    assert profile.null_profile(empty).collect()[0].asDict() == {"a": 0, "b": 0, "c": 0}


def test_class_counts_null_group_is_zero(spark):
    df = spark.createDataFrame([(0,), (0,), (1,), (None,)], "stroke int")
    got = {r["stroke"]: r["labelCount"] for r in profile.class_counts(df).collect()}
    assert got == {0: 2, 1: 1, None: 0}


def test_category_modes_ties_go_to_lowest(spark):
    df = spark.createDataFrame([("b", None), ("a", None), (" A", None), ("B ", None)], "g string, h string")
    got = {r["column_name"]: (r["mode_value"], r["mode_count"]) for r in profile.category_modes(df, ["g", "h"]).collect()}
    assert got == {"g": ("a", 2), "h": (None, 0)}


def test_approx_distinct_is_exact_for_small_groups(spark):
    df = spark.createDataFrame([(s, i % (s * 5)) for s in range(1, 8) for i in range(40)], "site long, rid long")
    got = {r["site"]: r["approx_records"] for r in profile.approx_distinct_by(df, "site", "rid").collect()}
    assert got == {s: min(40, s * 5) for s in range(1, 8)}


def test_rule_violations_first_rule_and_case_insensitive(spark):
    # Made-up records for the test.
    rows = [
        (1, " FEMALE ", 130.0, 0, 0, "yes", "Private", "urban", 90.0, float("nan"), None, 0),
        (2, "robot", None, 2, 0, "No", "children", "Rural", 30.0, 25.0, "vapes", 1),
    ]
    schema = ("record_id long, gender string, age double, hypertension int, heart_disease int, "
              "ever_married string, work_type string, Residence_type string, avg_glucose_level double, "
              "bmi double, smoking_status string, stroke int")
    got = {(r["record_id"], r["column_name"]): r["rule"]
           for r in quality.rule_violations(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        (1, "age"): "out_of_range", (1, "bmi"): "missing",
        (2, "gender"): "unknown_category", (2, "age"): "missing", (2, "hypertension"): "out_of_range",
        (2, "avg_glucose_level"): "out_of_range", (2, "smoking_status"): "unknown_category",
    }


def test_quantiles_of_an_empty_feature_are_null(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None)], "a double, b double")
    rows = {(r["feature"], r["quantile"]): r["value"]
            for r in profile.approx_quantiles(df, ["a", "b"], [0.5, 0.99]).collect()}
    assert rows == {("a", 0.5): 2.0, ("a", 0.99): 3.0, ("b", 0.5): None, ("b", 0.99): None}
