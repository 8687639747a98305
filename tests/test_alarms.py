"""Alarms of changed values: against a plain loop, with restarts, retries and batches of any size."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from rareclass.streaming import alarms

SCHEMA = "request_id long, received_at timestamp, site_id long, age double, avg_glucose_level double, bmi double"


def plain_levels(rows):
    """The test of every site and column over all of its values at once."""
    first = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        first.setdefault(r[0], r)
    out = {}
    for site in {r[2] for r in rows}:
        for k, name in enumerate(alarms.MEASURED, 3):
            xs = [(r[1], r[k]) for r in first.values() if r[2] == site and r[k] is not None and not math.isnan(r[k])]
            count, last, up, down, known = 0, None, 0.0, 0.0, []
            for at, x in xs:
                if len(known) < 50:
                    known.append(x)
                    continue
                m, s = statistics.fmean(known), statistics.stdev(known)
                z = max(-3, min(3, (x - m) / s)) if s else 3 * ((x > m) - (x < m))
                up, down = max(0, up + z - 0.5), max(0, down - z - 0.5)
                if max(up, down) > 20:
                    count, last, up, down, known = count + 1, at, 0.0, 0.0, []
            if xs:
                out[site, name] = len(xs), count, last, pytest.approx(max(up, down), abs=1e-9)
    return out


@pytest.mark.parametrize("batches", [1, 5])
def test_alarms_equal_a_plain_loop(spark, tmp_path, batches):
    draw, start = random.Random(9), dt.datetime(2025, 1, 1)
    # Made-up requests: site 1 sends glucose in another unit from the middle on, site 2 always the same age.
    rows = [(i, start + dt.timedelta(minutes=i // 3), site := draw.choice([1, 1, 2, 3]),
             40.0 if site == 2 and i < 900 else draw.gauss(50, 15), draw.gauss(106, 20) / (18 if site == 1 and i > 700 else 1),
             draw.choice([None, math.nan, draw.gauss(28, 5)])) for i in range(1500)]
    late = start + dt.timedelta(minutes=600)
    rows += [(r[0], late + dt.timedelta(seconds=r[0]), *r[2:]) for r in rows[::7]]      # retries
    rows.sort(key=lambda r: r[1])
    watch, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    bounds = [len(rows) * k // batches for k in range(batches + 1)]
    for low, high in zip(bounds, bounds[1:]):
        spark.createDataFrame(rows[low:high], SCHEMA).write.mode("append").parquet(watch)
        query = alarms.start_alarm_stream(spark.readStream.schema(SCHEMA).parquet(watch), out, checkpoint)
        query.awaitTermination()
    got = {(r.site_id, r.column_name): tuple(r)[2:] for r in alarms.read_levels(spark, out).collect()}
    want = plain_levels(rows)
    assert got == want and want[1, "avg_glucose_level"][1] >= 1 and want[2, "age"][1] >= 1
    assert alarms.read_alarms(spark, out).count() == sum(r[1] for r in want.values())
