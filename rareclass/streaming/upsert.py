"""Keep the latest version of every record from a stream of appended records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rareclass.sources.current_table import CurrentTable


def start_upsert_stream(records: DataFrame, table_dir: str, checkpoint_dir: str,
                        key: str = "record_id", version: str = "updated_at",
                        trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch into the current-records table at ``table_dir``.

    Batch ``n`` is merge ``n + 1``, which rewrites the table, so batches should be
    large: trigger them by the hour or day, not by the second.  A replay writes
    the same rows again; versions older than the stored one never replace it,
    however late they arrive.
    """
    spark = records.sparkSession
    table = CurrentTable(spark, table_dir, key, version)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, number=batch_id + 1)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
