"""Alarms when the values that a site sends change lastingly, for instance through a wrong unit."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rareclass.operators.changes import ChangeDetector
from rareclass.sources.batch_table import BatchTable
from rareclass.streaming.scoring import first_arrivals

MEASURED = ("age", "avg_glucose_level", "bmi")
ALARM_SCHEMA = "site_id bigint, column_name string, raised_at timestamp"
STATE = {"site_id": pa.int64(), "column_name": pa.string(), "values": pa.int64(), "alarms": pa.int64(),
         "last_alarm": pa.int64(), "gathered": pa.list_(pa.float64()), "mean": pa.float64(), "deviation": pa.float64(),
         "up": pa.float64(), "down": pa.float64(), "raised": pa.list_(pa.int64())}
STATE_SCHEMA = ("site_id bigint, column_name string, values bigint, alarms bigint, last_alarm bigint, gathered array<double>, "
                "mean double, deviation double, up double, down double, raised array<bigint>")
REMEMBERED = ("gathered", "mean", "deviation", "up", "down")


def _advance(key: tuple, values: pa.Table, states: pa.Table) -> pa.Table:
    """The state of one site and column after this batch's values, with the times of the alarms that they raise."""
    state = states.to_pylist()[0] if len(states) else {"values": 0, "alarms": 0, "last_alarm": None}
    detector = ChangeDetector(**{c: state[c] for c in REMEMBERED if c in state})
    ordered = values.sort_by([("at", "ascending"), ("request_id", "ascending")])
    raised = [at for at, x in zip(ordered["at"].to_pylist(), ordered["value"].to_pylist()) if detector.alarm(x)]
    row = {"site_id": key[0].as_py(), "column_name": key[1].as_py(), "values": state["values"] + len(values),
           "alarms": state["alarms"] + len(raised), "last_alarm": raised[-1] if raised else state["last_alarm"],
           "raised": raised} | {c: getattr(detector, c) for c in REMEMBERED}
    return pa.Table.from_pylist([row], pa.schema(STATE))


def _states(spark, out_dir: str) -> BatchTable:
    return BatchTable(spark, f"{out_dir}/states", STATE_SCHEMA)


def start_alarm_stream(request_stream: DataFrame, out_dir: str, checkpoint_dir: str, columns: Sequence[str] = MEASURED,
                       trigger: dict | None = None) -> StreamingQuery:
    """Test the ``columns`` of each site's requests for lasting changes, and append alarms as they are raised.

    Micro-batches must arrive in order of ``received_at``; within one, rows may
    come in any order.  A request counts once, at its earliest copy.  Each batch
    continues from the states that the one before it wrote, so neither restarts
    nor the size of batches change an alarm, and a replayed batch counts once.
    """
    spark = request_stream.sparkSession
    states, alarms = _states(spark, out_dir), BatchTable(spark, f"{out_dir}/alarms", ALARM_SCHEMA)

    def test(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("first_seen") == F.col("last_seen")).select("request_id", "first.*")
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        values = fresh.select("site_id", "request_id", F.unix_micros("received_at").alias("at"), F.inline(entries)).where(
            "value IS NOT NULL AND NOT isnan(value)")
        keys = ["site_id", "column_name"]
        states.write(batch_id, values.groupBy(*keys).cogroup(states.last(batch_id).groupBy(*keys)).applyInArrow(
            _advance, STATE_SCHEMA))
        alarms.write(batch_id, states.last(batch_id + 1).select(
            *keys, F.explode("raised").alias("at")).select(*keys, F.timestamp_micros("at").alias("raised_at")))

    requests = request_stream.select("request_id", "received_at", "site_id", *columns)
    writer = (first_arrivals(requests).writeStream.outputMode("update").foreachBatch(test)
              .option("checkpointLocation", checkpoint_dir))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_alarms(spark, out_dir: str) -> DataFrame:
    """Every alarm: its site, column and the arrival of the request that raised it."""
    return BatchTable(spark, f"{out_dir}/alarms", ALARM_SCHEMA).read()


def read_levels(spark, out_dir: str) -> DataFrame:
    """Per site and column: values and alarms so far, the last alarm, and how close the next one is (``level``)."""
    return _states(spark, out_dir).last().select(
        "site_id", "column_name", "values", "alarms", F.timestamp_micros("last_alarm").alias("last_alarm_at"),
        F.greatest("up", "down").alias("level"))
