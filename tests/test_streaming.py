"""Streams equal their batch counterparts, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import math
from rareclass.streaming import intake as intake_stream


def _run_once(query):
    query.awaitTermination()
    query.stop()


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_intake_stream_reads_large_files_in_blocks_and_survives_a_repeated_batch(spark, tmp_path):
    # Made-up lines for the test; every hundredth has a bad age.
    folder = tmp_path / "landing" / "file_name=a.csv"
    folder.mkdir(parents=True)
    (folder / "part.txt").write_text("id,age\n" + "".join(f"{i},{i % 90 if i % 100 else 'old'}\n" for i in range(2, 3001)))
    watch, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        # The second checkpoint knows of no earlier batch, as after a crash before its commit.
        for checkpoint in (f"{ckpt}/first", f"{ckpt}/second"):
            intake_stream.start_parse_stream(spark, watch, out, checkpoint).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    intake_stream.start_record_stream(spark, out, ckpt).awaitTermination()
    got = intake_stream.record_table(spark, out).read()
    assert sorted((r.id, r.age) for r in got.collect()) == [(i, float(i % 90)) for i in range(2, 3001) if i % 100]
    bad = spark.read.schema(intake_stream.QUARANTINE_SCHEMA).parquet(f"{out}/quarantine")
    assert sorted(r.line_no for r in bad.collect()) == list(range(100, 3001, 100))
