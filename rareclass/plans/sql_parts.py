"""Shared DuckDB SQL fragments for check queries over the record tables."""

from __future__ import annotations


def norm(col: str) -> str:
    """Trim, single-space and lower-case a value; blank becomes NULL."""
    return f"nullif(lower(trim(regexp_replace({col}, '\\s+', ' ', 'g'))), '')"


def usable(col: str) -> str:
    """The value unless it is NaN."""
    return f"CASE WHEN NOT isnan({col}) THEN {col} END"


CURRENT = (
    "cur AS (SELECT * FROM health_records "
    "QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1)"
)

LABELLED = "lab AS (SELECT * FROM cur WHERE stroke IN (0, 1))"

# The cleaned six-feature table, as relation ``clean``.
CLEAN = ",\n".join([
    CURRENT,
    LABELLED,
    f"lab2 AS (SELECT *, {norm('work_type')} AS wn, "
    f"coalesce({norm('smoking_status')}, 'never smoked') AS sn FROM lab)",
    "wc AS (SELECT wn, row_number() OVER (ORDER BY count(*) DESC, wn) - 1 AS code "
    "FROM lab2 WHERE wn IS NOT NULL GROUP BY wn)",
    "sc AS (SELECT sn, row_number() OVER (ORDER BY count(*) DESC, sn) - 1 AS code "
    "FROM lab2 GROUP BY sn)",
    f"means AS (SELECT avg({usable('avg_glucose_level')}) AS mg, avg({usable('bmi')}) AS mb FROM lab2)",
    "clean AS (SELECT lab2.record_id AS id, lab2.stroke AS stroke, lab2.age AS age, "
    "CAST(lab2.hypertension AS DOUBLE) AS hypertension, "
    "CAST(coalesce(wc.code, (SELECT count(*) FROM wc)) AS DOUBLE) AS indexedWork, "
    "CASE WHEN lab2.avg_glucose_level IS NULL OR isnan(lab2.avg_glucose_level) THEN means.mg "
    "ELSE lab2.avg_glucose_level END AS agl2, "
    "CASE WHEN lab2.bmi IS NULL OR isnan(lab2.bmi) THEN means.mb ELSE lab2.bmi END AS bmi2, "
    "CAST(coalesce(sc.code, (SELECT count(*) FROM sc)) AS DOUBLE) AS indexedSmoking "
    "FROM lab2 LEFT JOIN wc ON lab2.wn = wc.wn LEFT JOIN sc ON lab2.sn = sc.sn, means)",
])


def with_clean(select: str, *extra: str) -> str:
    return "WITH " + ",\n".join((CLEAN,) + extra) + "\n" + select


def with_current(select: str, *extra: str) -> str:
    return "WITH " + ",\n".join((CURRENT,) + extra) + "\n" + select
