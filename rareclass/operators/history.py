"""What was known about a group at a given moment, from records that arrive and are corrected over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareclass.session import cut_lineage
from rareclass.spec import RecordSpec

#: Seconds of arrivals that one task adds up; a busy group is spread over as many tasks as it has such spans.
SPAN = 86_400


def known_spans(records: DataFrame, spec: RecordSpec = RecordSpec()) -> DataFrame:
    """``records`` with ``known_from`` and ``known_until``, a row's time as the latest known version of its record.

    A version counts from its first arrival until that of any later version,
    ``known_until`` being NULL if there is none.  In further copies of a version,
    and in one that arrives after a later version, ``known_from`` is NULL: they never count.
    """
    rest = [c for c in records.columns if c not in (spec.key, spec.version, spec.arrival)]
    newest_first = Window.partitionBy(spec.key).orderBy(F.desc(spec.version), spec.arrival, *rest)
    copy = (F.row_number().over(newest_first) > 1) & F.lag(spec.version).over(newest_first).eqNullSafe(F.col(spec.version))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    spans = records.withColumn("first_known", F.when(~copy, F.col(spec.arrival))).withColumn(
        "known_until", F.min("first_known").over(later))
    counts = F.col("known_until").isNull() | (F.col("first_known") < F.col("known_until"))
    return spans.withColumn("known_from", F.when(counts, F.col("first_known"))).drop("first_known")


def running_totals(events: DataFrame, group: str, time: str, sums: list[str], latest: list[str], wanted: str,
                   span: int = SPAN) -> DataFrame:
    """The ``wanted`` events with the sums and maxima of all events of their group up to and at their time.

    Each group's time is cut into spans, so that no task gets all rows of a
    busy group.  Events are added up within their span once; of those not
    wanted, only each span's last one is kept, as it holds the span's totals.
    """
    def upto(order: Window, name: str = "") -> list[Column]:
        return [f(c).over(order).alias(f"{name}{c}") for f, columns in ((F.sum, sums), (F.max, latest)) for c in columns]

    cut = events.withColumn("span", F.floor(F.unix_seconds(time) / span)).where(
        F.col(group).isNotNull() & F.col("span").isNotNull())
    within = Window.partitionBy(group, "span").orderBy(time)
    kept = [c for c in cut.columns if c not in (*sums, *latest)]
    summed = cut_lineage(cut.select(
        *kept, *upto(within.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
        F.lead(F.lit(True)).over(within).isNull().alias("closes")).where(F.expr(wanted) | F.col("closes")), "running-totals")
    earlier = Window.partitionBy(group).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = summed.where("closes").select(group, "span", *upto(earlier, "before_"))
    return summed.where(wanted).join(before, [group, "span"]).select(
        *[c for c in kept if c != "span"],
        *((F.coalesce(c, F.lit(0)) + F.coalesce(f"before_{c}", F.lit(0))).alias(c) for c in sums),
        *(F.greatest(c, f"before_{c}").alias(c) for c in latest))


def site_features(requests: DataFrame, records: DataFrame) -> DataFrame:
    """What was known about each request's site when the request was sent.

    ``records`` may hold corrections: a record counts once, by the latest
    version that had arrived, at that version's site.  Requests and changes of
    what is known are put in one table and summed in order of time, so no
    request is joined with records.  Glucose is summed in decimals, so that a
    corrected value leaves nothing behind.
    """
    glucose = F.col("avg_glucose_level")
    glucose = F.when(~F.isnan(glucose), glucose).try_cast("decimal(28,10)")
    spans = known_spans(records.select("record_id", "updated_at", "ingested_at", "site_id", "stroke", "avg_glucose_level"))
    # Each row adds itself when it arrives, if it counts then, and takes itself back when a later version arrives.
    arrives = F.col("change") == 1
    changes = spans.withColumn("change", F.explode(F.array(F.lit(1), F.lit(-1)))).where(
        arrives | (F.col("known_from").isNotNull() & F.col("known_until").isNotNull()))

    def count(of: Column) -> Column:
        return F.when(F.col("known_from").isNotNull() & of, F.col("change")).otherwise(0).cast("long")

    events = changes.select(
        "site_id", F.when(arrives, F.col("ingested_at")).otherwise(F.col("known_until")).alias("time"),
        count(F.lit(True)).alias("records"), count(F.col("stroke") == 1).alias("positives"),
        count(F.col("stroke").isin(0, 1)).alias("labelled"), count(glucose.isNotNull()).alias("measured"),
        F.when(F.col("known_from").isNotNull(), F.when(arrives, glucose).otherwise(-glucose)).alias("glucose"),
        F.when(arrives, F.col("ingested_at")).alias("last")).unionByName(
        requests.select("site_id", F.col("sent_at").alias("time"), "request_id"), allowMissingColumns=True)
    sums = ["records", "positives", "labelled", "glucose", "measured"]
    return running_totals(events, "site_id", "time", sums, ["last"], "request_id IS NOT NULL").select(
        "request_id", "site_id", F.col("time").alias("sent_at"), F.col("records").alias("site_records"),
        F.col("positives").alias("site_positives"), F.try_divide("positives", "labelled").alias("site_stroke_rate"),
        F.try_divide(F.col("glucose").cast("double"), F.col("measured")).alias("site_mean_glucose"),
        F.col("last").alias("site_last_ingested"))
