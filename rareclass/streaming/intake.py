"""Ingest CSV intake files continuously as they land in a folder.

Two streams work one after the other, or side by side with a trigger that
goes on.  The first reads landed files in blocks, so that no file is too large
for a task, and stages their parsed lines.  The second takes staged lines and
publishes records and quarantined lines that it hasn't seen before.  A batch
that the first stream repeats after a crash stages the same lines again, which
the second one then drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rareclass.operators import intake
from rareclass.sources.batch_table import BatchTable
from rareclass.sources.intake_files import few_listing_tasks, numbered_lines, stream_line_files

QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string"
STAGED_SCHEMA = f"file_name string, line_no int, line string, {intake.RECORD_SCHEMA}, reason string"


def record_table(spark: SparkSession, out_dir: str) -> BatchTable:
    return BatchTable(spark, f"{out_dir}/records", intake.RECORD_SCHEMA)


def start_parse_stream(spark: SparkSession, watch_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Read each landed file once, parse it as the batch ingest does, and stage its lines."""
    def stage(batch: DataFrame, batch_id: int) -> None:
        intake.parse(numbered_lines(batch)).write.mode("append").parquet(f"{out_dir}/staged")

    with few_listing_tasks(spark):
        writer = stream_line_files(spark, watch_dir, max_files).writeStream.foreachBatch(stage)
        return writer.option("checkpointLocation", f"{checkpoint_dir}/parse").trigger(**(trigger or {"availableNow": True})).start()


def start_record_stream(spark: SparkSession, out_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Publish staged records not published before; quarantined lines go aside.

    Repeated records, such as those of a re-sent file, are dropped by Spark's
    streaming deduplication on a key of all record columns, held in state,
    so each batch costs work in proportion to the batch.
    """
    spark.createDataFrame([], STAGED_SCHEMA).write.mode("ignore").parquet(f"{out_dir}/staged")
    staged = spark.readStream.schema(STAGED_SCHEMA).parquet(f"{out_dir}/staged")
    fresh = staged.withColumn("_row", intake.row_key(staged)).dropDuplicates(["_row"])
    records_out = record_table(spark, out_dir)
    quarantined = BatchTable(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        records_out.write(batch_id, batch.where(F.col("reason").isNull()).select(*intake.RECORD_TYPES))
        quarantined.write(batch_id, intake.quarantine(batch))
        batch.unpersist()

    writer = fresh.writeStream.foreachBatch(publish).option("checkpointLocation", f"{checkpoint_dir}/records")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingest_landed_files(spark: SparkSession, watch_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files: int | None = None) -> None:
    """Ingest what has landed since the last call, and return when it is published."""
    start_parse_stream(spark, watch_dir, out_dir, checkpoint_dir, max_files).awaitTermination()
    start_record_stream(spark, out_dir, checkpoint_dir).awaitTermination()
