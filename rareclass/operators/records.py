"""Record versions: the latest version per key, merging, and version profiles.

Health records arrive appended: a record may be re-sent (an exact copy) or
corrected (a later ``updated_at``).  The current table keeps, per key, the
version with the greatest version time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.spec import RecordSpec


def latest_versions(records: DataFrame, key: str = "record_id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are copies, so any one of them may stand.
    ``row_number() = 1`` lets Spark keep the top row per key in every input
    partition before the shuffle (a partial window group limit), so repeated
    versions never cross the network, and unused columns are pruned from the scan.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return records.withColumn("_latest", F.row_number().over(w)).where("_latest = 1").drop("_latest")


def current_records(records: DataFrame, spec: RecordSpec = RecordSpec()) -> DataFrame:
    return latest_versions(records, spec.key, spec.version)


def labelled(records: DataFrame, spec: RecordSpec = RecordSpec()) -> DataFrame:
    """Rows whose label is one of the two classes, 0 or 1."""
    return records.where(F.col(spec.label).isin(0, 1))


def current_labelled(records: DataFrame, spec: RecordSpec = RecordSpec()) -> DataFrame:
    return labelled(current_records(records, spec), spec)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str = "record_id",
                 version: str = "updated_at") -> DataFrame:
    """Merge a batch of appended rows into a current table.

    The result holds per key the newest version of the stored row and the
    batch.  An older version arriving late never replaces a newer one, and a
    batch applied twice changes nothing.
    """
    merged = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_versions(merged, key, version)


def merge_changes(current: DataFrame | None, delivery: DataFrame, spec: RecordSpec = RecordSpec()) -> DataFrame:
    """What merging ``delivery`` into ``current`` changes, in one row: rows received, ids
    that are new, updated and unchanged, and ids in the table afterwards."""
    sent = delivery.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n"), F.max(spec.version).alias("sent"))
    known = (delivery.where(F.lit(False)) if current is None else current).select(
        spec.key, F.col(spec.version).alias("stored"))
    new, old = F.col("stored").isNull(), F.col("sent").isNotNull() & F.col("stored").isNotNull()
    return sent.join(known, spec.key, "full").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("received_rows"),
        F.count(F.when(new, 1)).alias("new_records"),
        F.count(F.when(old & (F.col("sent") > F.col("stored")), 1)).alias("updated_records"),
        F.count(F.when(old & (F.col("sent") <= F.col("stored")), 1)).alias("unchanged_records"),
        F.count(F.lit(1)).alias("table_records"))


def version_counts(records: DataFrame, spec: RecordSpec = RecordSpec()) -> DataFrame:
    """Per key with more than one stored row: rows, distinct versions, exact copies,
    first and last arrival, and whether the non-null labels disagree."""
    per_version = (
        records.groupBy(spec.key, spec.version)
        .agg(F.count(F.lit(1)).alias("n"),
             F.min(spec.arrival).alias("first_in"), F.max(spec.arrival).alias("last_in"),
             F.min(spec.label).alias("lo"), F.max(spec.label).alias("hi"))
    )
    out = (
        per_version.groupBy(spec.key)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"),
             F.min("first_in").alias("first_ingested_at"), F.max("last_in").alias("last_ingested_at"),
             F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .where(F.col("rows") > 1)
    )
    return out.select(
        F.col(spec.key).alias("record_id"), F.col("rows").cast("bigint").alias("rows"),
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("rows") - F.col("versions")).cast("bigint").alias("copies"),
        "first_ingested_at", "last_ingested_at",
        F.coalesce(F.col("lo") != F.col("hi"), F.lit(False)).alias("label_changed"),
    )
