"""Matrix jobs over the coordinate tables ``matrix_shapes``, ``matrix_cells``
and ``matrix_tasks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import matrix
from rareclass.plans import sql_parts as q
from rareclass.plans.cleaning import cleaned
from rareclass.sources.tables import MATRIX_CELLS, MATRIX_SHAPES, MATRIX_TASKS, read_table
from rareclass.spec import FEATURES


def _inputs(spark: SparkSession, tables_dir: str):
    shapes = read_table(spark, tables_dir, MATRIX_SHAPES)
    cells = read_table(spark, tables_dir, MATRIX_CELLS)
    tasks = read_table(spark, tables_dir, MATRIX_TASKS)
    return shapes, cells, tasks


def _prepared(spark: SparkSession, tables_dir: str):
    shapes, cells, tasks = _inputs(spark, tables_dir)
    return matrix.shaped_tasks(tasks, shapes), matrix.valid_cells(cells, shapes)


def matrix_cell_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells outside their declared shape and tasks whose operands do not fit."""
    return matrix.validate(*_inputs(spark, tables_dir))


def matrix_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """alpha*A + beta*B for every fitting add task."""
    return matrix.add(*_prepared(spark, tables_dir))


def gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """alpha * A^T A for every gram task."""
    return matrix.gram(*_prepared(spark, tables_dir))


def matrix_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """alpha*A*x + beta*y for every fitting gemv task."""
    return matrix.gemv(*_prepared(spark, tables_dir))


def matrix_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """alpha*A*B + beta*C for every fitting gemm task."""
    return matrix.gemm(*_prepared(spark, tables_dir))


def feature_gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of x x^T over the complete cleaned feature vectors."""
    c = cleaned(spark, tables_dir)
    complete = c.where(" AND ".join(f"{f} IS NOT NULL" for f in FEATURES))
    return matrix.feature_gram(complete, list(FEATURES))


# Check SQL for DuckDB.
_SHAPED = (
    "WITH vc AS (SELECT c.mat_id, c.i, c.j, c.value FROM matrix_cells c JOIN matrix_shapes s USING (mat_id) "
    "WHERE c.i >= 0 AND c.j >= 0 AND c.i < s.n_rows AND c.j < s.n_cols),\n"
    "t AS (SELECT t.*, a.n_rows AS ar, a.n_cols AS ac, b.n_rows AS br, b.n_cols AS bc, c.n_rows AS cr, "
    "c.n_cols AS cc FROM matrix_tasks t LEFT JOIN matrix_shapes a ON t.a_id = a.mat_id "
    "LEFT JOIN matrix_shapes b ON t.b_id = b.mat_id LEFT JOIN matrix_shapes c ON t.c_id = c.mat_id),\n"
    "ok AS (SELECT *, ar IS NOT NULL AND coalesce(CASE op "
    "WHEN 'add' THEN b_id IS NOT NULL AND br = ar AND bc = ac "
    "WHEN 'gram' THEN true "
    "WHEN 'gemv' THEN b_id IS NOT NULL AND br = ac AND bc = 1 AND (c_id IS NULL OR (cr = ar AND cc = 1)) "
    "WHEN 'gemm' THEN b_id IS NOT NULL AND br = ac AND (c_id IS NULL OR (cr = ar AND cc = bc)) "
    "ELSE false END, false) AS fits FROM t)\n"
)
MATRIX_CELL_VALIDATION_SQL = _SHAPED + (
    "SELECT 'cell_out_of_shape' AS problem, CAST(NULL AS BIGINT) AS task_id, c.mat_id, c.i, c.j "
    "FROM matrix_cells c LEFT JOIN matrix_shapes s USING (mat_id) "
    "WHERE s.n_rows IS NULL OR c.i < 0 OR c.j < 0 OR c.i >= s.n_rows OR c.j >= s.n_cols "
    "UNION ALL SELECT 'shape_mismatch', task_id, NULL, NULL, NULL FROM ok WHERE NOT fits"
)
MATRIX_ADD_SQL = _SHAPED + (
    "SELECT task_id, i, j, sum(v) AS value FROM ("
    "SELECT ok.task_id, vc.i, vc.j, ok.alpha * vc.value AS v FROM ok JOIN vc ON vc.mat_id = ok.a_id "
    "WHERE ok.op = 'add' AND ok.fits UNION ALL "
    "SELECT ok.task_id, vc.i, vc.j, ok.beta * vc.value FROM ok JOIN vc ON vc.mat_id = ok.b_id "
    "WHERE ok.op = 'add' AND ok.fits) GROUP BY 1, 2, 3 HAVING sum(v) <> 0"
)
GRAM_MATRIX_SQL = _SHAPED + (
    "SELECT ok.task_id, x.j AS i, y.j AS j, sum(ok.alpha * x.value * y.value) AS value "
    "FROM ok JOIN vc x ON x.mat_id = ok.a_id JOIN vc y ON y.mat_id = ok.a_id AND y.i = x.i "
    "WHERE ok.op = 'gram' AND ok.fits AND ok.alpha <> 0 GROUP BY 1, 2, 3 HAVING sum(ok.alpha * x.value * y.value) <> 0"
)
MATRIX_VECTOR_SQL = _SHAPED + (
    "SELECT task_id, i, sum(v) AS value FROM ("
    "SELECT ok.task_id, a.i, ok.alpha * a.value * x.value AS v FROM ok JOIN vc a ON a.mat_id = ok.a_id "
    "JOIN vc x ON x.mat_id = ok.b_id AND x.i = a.j WHERE ok.op = 'gemv' AND ok.fits UNION ALL "
    "SELECT ok.task_id, y.i, ok.beta * y.value FROM ok JOIN vc y ON y.mat_id = ok.c_id "
    "WHERE ok.op = 'gemv' AND ok.fits) GROUP BY 1, 2 HAVING sum(v) <> 0"
)
MATRIX_MULTIPLY_SQL = _SHAPED + (
    "SELECT task_id, i, j, sum(v) AS value FROM ("
    "SELECT ok.task_id, a.i, b.j, ok.alpha * a.value * b.value AS v FROM ok JOIN vc a ON a.mat_id = ok.a_id "
    "JOIN vc b ON b.mat_id = ok.b_id AND b.i = a.j WHERE ok.op = 'gemm' AND ok.fits UNION ALL "
    "SELECT ok.task_id, c.i, c.j, ok.beta * c.value FROM ok JOIN vc c ON c.mat_id = ok.c_id "
    "WHERE ok.op = 'gemm' AND ok.fits) GROUP BY 1, 2, 3 HAVING sum(v) <> 0"
)
FEATURE_GRAM_MATRIX_SQL = q.with_clean(
    "SELECT p.i, q.i AS j, p.n AS row_a, q.n AS row_b, coalesce(sum(" +
    "list_extract(x, CAST(p.i + 1 AS INTEGER)) * list_extract(x, CAST(q.i + 1 AS INTEGER))), 0.0) AS value "
    "FROM (SELECT [" + ", ".join(FEATURES) + "] AS x FROM clean WHERE "
    + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES) + ") r, "
    "(SELECT CAST(i AS BIGINT) AS i, n FROM (VALUES " + ", ".join(f"({i}, '{f}')" for i, f in enumerate(FEATURES))
    + ") v(i, n)) p, (SELECT CAST(i AS BIGINT) AS i, n FROM (VALUES "
    + ", ".join(f"({i}, '{f}')" for i, f in enumerate(FEATURES)) + ") v(i, n)) q GROUP BY 1, 2, 3, 4"
)
