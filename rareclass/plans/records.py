"""Jobs over health records: current versions, merging, profiles and rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.months import month_bounds, utc_month
from rareclass.operators import profile, quality, records
from rareclass.plans import sql_parts as q
from rareclass.session import fresh_dir
from rareclass.sources.current_table import CurrentTable
from rareclass.sources.tables import HEALTH_RECORDS, read_table
from rareclass.spec import CATEGORICALS, RecordSpec

SPEC = RecordSpec()


def health_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HEALTH_RECORDS)


def upsert_health_records(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the appended records into a persistent current-records table and
    return the table: per record_id the row with the greatest updated_at.

    ``table_dir`` names the table's folder, whether it exists or not; without
    it, a new table is made.  Merging the same records again changes nothing.
    """
    table = CurrentTable(spark, table_dir or fresh_dir(spark, "current_records"))
    number = table.merge(health_records(spark, tables_dir))
    return table.read(before=number + 1)


def merge_deliveries(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the records of each month of arrival, in order, into one table; return what each delivery changed.

    Months are read by their bounds, which prunes a table stored in order of
    arrival.  Each delivery's log row is written before its merge.
    """
    run, stored = fresh_dir(spark, "deliveries"), health_records(spark, tables_dir)
    table = CurrentTable(spark, table_dir or f"{run}/current")
    months = sorted(r[0] for r in stored.select(utc_month(SPEC.arrival)).distinct().collect())
    for month in months:
        start, end = month_bounds(month)
        delivery = stored.where((F.col(SPEC.arrival) >= F.lit(start)) & (F.col(SPEC.arrival) < F.lit(end)))
        records.merge_changes(table.read(), delivery, SPEC).select(
            F.lit(month).alias("delivery"), "*").write.parquet(f"{run}/log/{month}")
        table.merge(delivery)
    return spark.read.schema(DELIVERY_LOG).parquet(*[f"{run}/log/{month}" for month in months]) if months else \
        spark.createDataFrame([], DELIVERY_LOG)


DELIVERY_LOG = ("delivery string, received_rows bigint, new_records bigint, updated_records bigint, "
                "unchanged_records bigint, table_records bigint")


CURRENT_RECORDS_SQL = q.with_current("SELECT * FROM cur")


def record_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent and corrected records: rows, versions and copies per record_id."""
    return records.version_counts(health_records(spark, tables_dir), SPEC)


RECORD_VERSION_COUNTS_SQL = """
SELECT record_id, count(*) AS rows, count(DISTINCT updated_at) AS versions,
       count(*) - count(DISTINCT updated_at) AS copies,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       coalesce(min(stroke) <> max(stroke), false) AS label_changed
FROM health_records GROUP BY record_id HAVING count(*) > 1
"""


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the stored records, in one row."""
    return profile.null_profile(health_records(spark, tables_dir))


NULL_PROFILE_COLUMNS = (
    "record_id", "site_id", "updated_at", "ingested_at", "gender", "age", "hypertension",
    "heart_disease", "ever_married", "work_type", "Residence_type", "avg_glucose_level", "bmi",
    "smoking_status", "stroke", "intake_note",
)
NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in NULL_PROFILE_COLUMNS
) + " FROM health_records"


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records per label value; the NULL label's count is 0."""
    cur = records.current_records(health_records(spark, tables_dir), SPEC)
    return profile.class_counts(cur, SPEC.label)


CLASS_COUNTS_SQL = q.with_current("SELECT stroke, count(stroke) AS labelCount FROM cur GROUP BY stroke")


def class_rates_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled current records and the stroke rate per site."""
    cur = records.current_labelled(health_records(spark, tables_dir), SPEC)
    return profile.class_rates(cur, "site_id", SPEC.label, SPEC.positive)


CLASS_RATES_BY_SITE_SQL = q.with_current(
    "SELECT site_id, count(*) AS records, count(*) FILTER (WHERE stroke = 1) AS positives, "
    "(count(*) FILTER (WHERE stroke = 1)) / count(*) AS positive_rate "
    "FROM cur WHERE stroke IN (0, 1) GROUP BY site_id"
)


def approx_distinct_records_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct record ids per site (within a few percent; small sites exact)."""
    return profile.approx_distinct_by(health_records(spark, tables_dir), "site_id", "record_id")


def record_quality_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule each current record breaks, one row per record and column."""
    cur = records.current_records(health_records(spark, tables_dir), SPEC)
    return quality.rule_violations(cur, SPEC.key)


def _violation_sql() -> str:
    parts = []
    for c in quality.CHECK_ORDER:
        missing = f"{c} IS NULL" + (" OR isnan(bmi)" if c == "bmi" else "")
        if c not in quality.REQUIRED:
            missing = "false"
        if c in quality.NUMERIC_RANGES:
            lo, hi = quality.NUMERIC_RANGES[c]
            bad = f"{c} < {lo} OR {c} > {hi}"
        elif c in quality.FLAG_COLUMNS:
            bad = f"{c} NOT IN (0, 1)"
        else:
            bad = "false"
        if c in quality.ALLOWED_CATEGORIES:
            allowed = ", ".join(f"'{v}'" for v in quality.ALLOWED_CATEGORIES[c])
            unknown = f"{c} IS NOT NULL AND coalesce({q.norm(c)}, '') NOT IN ({allowed})"
        else:
            unknown = "false"
        parts.append(
            f"SELECT record_id, '{c}' AS column_name, CASE WHEN {missing} THEN 'missing' "
            f"WHEN coalesce({bad}, false) THEN 'out_of_range' "
            f"WHEN coalesce({unknown}, false) THEN 'unknown_category' END AS rule FROM cur"
        )
    return q.with_current("SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE rule IS NOT NULL")


RECORD_QUALITY_VIOLATIONS_SQL = _violation_sql()


def category_stroke_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stroke rate per normalised value of each categorical column."""
    cur = records.current_labelled(health_records(spark, tables_dir), SPEC)
    return profile.category_rates(cur, CATEGORICALS, SPEC.label, SPEC.positive)


CATEGORY_STROKE_RATES_SQL = q.with_current(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {q.norm(c)} AS value, count(*) AS records, "
        f"count(*) FILTER (WHERE stroke = 1) AS positives, "
        f"(count(*) FILTER (WHERE stroke = 1)) / count(*) AS positive_rate "
        f"FROM cur WHERE stroke IN (0, 1) GROUP BY 1, 2" for c in CATEGORICALS
    )
)


def category_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most common normalised value of each categorical column."""
    cur = records.current_records(health_records(spark, tables_dir), SPEC)
    return profile.category_modes(cur, CATEGORICALS)


CATEGORY_MODES_SQL = q.with_current(
    " UNION ALL ".join(
        f"SELECT * FROM (SELECT '{c}' AS column_name, "
        f"(SELECT v FROM (SELECT {q.norm(c)} AS v, count(*) AS n FROM cur WHERE {q.norm(c)} IS NOT NULL "
        f"GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS mode_value, "
        f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM cur WHERE {q.norm(c)} IS NOT NULL "
        f"GROUP BY {q.norm(c)})), 0) AS mode_count)" for c in CATEGORICALS
    )
)
