"""Linear algebra on coordinate matrices: ``(mat_id, i, j, value)`` cells.

An absent cell is zero and shapes are declared separately, since cells do
not reveal a matrix's size.  Every operation is a join on an index followed
by a grouped sum, so work is spread over cells rather than matrices:

* add:  ``alpha*A + beta*B``  — union of scaled cells, sum per (i, j);
* gram: ``alpha * A^T A``     — self-join of A on the row index i;
* gemv: ``alpha*A*x + beta*y`` — join of A's column index with x's row index;
* gemm: ``alpha*A*B + beta*C`` — join on the inner index, sum per (i, j).

Partial aggregation sums products inside each partition before the shuffle.
Exact zeros are left out of results.  Tasks whose operand shapes do not fit
produce no rows; ``validate`` reports them, together with cells outside
their matrix's declared shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products that one task makes of a single inner index; denser ones are split.
PRODUCTS = 5_000_000


def valid_cells(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Cells inside their matrix's declared shape."""
    s = shapes.select("mat_id", "n_rows", "n_cols")
    return (
        cells.join(s, "mat_id")
        .where((F.col("i") >= 0) & (F.col("j") >= 0) & (F.col("i") < F.col("n_rows"))
               & (F.col("j") < F.col("n_cols")))
        .select("mat_id", "i", "j", "value")
    )


def _with_shapes(tasks: DataFrame, shapes: DataFrame) -> DataFrame:
    out = tasks
    for role, col in (("a", "a_id"), ("b", "b_id"), ("c", "c_id")):
        s = shapes.select(F.col("mat_id").alias(col), F.col("n_rows").alias(f"{role}_rows"),
                          F.col("n_cols").alias(f"{role}_cols"))
        out = out.join(s, col, "left")
    return out


def _fits() -> F.Column:
    a_ok = F.col("a_rows").isNotNull()
    b_ok = F.col("b_id").isNotNull() & F.col("b_rows").isNotNull()
    c_set = F.col("c_id").isNotNull()
    c_known = F.col("c_rows").isNotNull()
    add = b_ok & (F.col("b_rows") == F.col("a_rows")) & (F.col("b_cols") == F.col("a_cols"))
    gemv = (b_ok & (F.col("b_rows") == F.col("a_cols")) & (F.col("b_cols") == 1)
            & (~c_set | (c_known & (F.col("c_rows") == F.col("a_rows")) & (F.col("c_cols") == 1))))
    gemm = (b_ok & (F.col("b_rows") == F.col("a_cols"))
            & (~c_set | (c_known & (F.col("c_rows") == F.col("a_rows"))
                         & (F.col("c_cols") == F.col("b_cols")))))
    fits = (F.when(F.col("op") == "add", add).when(F.col("op") == "gram", F.lit(True))
            .when(F.col("op") == "gemv", gemv).when(F.col("op") == "gemm", gemm)
            .otherwise(F.lit(False)))
    return a_ok & F.coalesce(fits, F.lit(False))


def shaped_tasks(tasks: DataFrame, shapes: DataFrame) -> DataFrame:
    """Tasks with their operand shapes and a ``fits`` flag."""
    return _with_shapes(tasks, shapes).withColumn("fits", _fits())


def validate(shapes: DataFrame, cells: DataFrame, tasks: DataFrame) -> DataFrame:
    """Cells outside their declared shape (or of an unknown matrix) and tasks
    whose operands do not fit."""
    s = shapes.select("mat_id", "n_rows", "n_cols")
    bad_cells = (
        cells.join(s, "mat_id", "left")
        .where(F.col("n_rows").isNull() | (F.col("i") < 0) | (F.col("j") < 0)
               | (F.col("i") >= F.col("n_rows")) | (F.col("j") >= F.col("n_cols")))
        .select(F.lit("cell_out_of_shape").alias("problem"), F.lit(None).cast("bigint").alias("task_id"),
                "mat_id", "i", "j")
    )
    bad_tasks = (
        shaped_tasks(tasks, shapes).where(~F.col("fits"))
        .select(F.lit("shape_mismatch").alias("problem"), "task_id",
                F.lit(None).cast("bigint").alias("mat_id"), F.lit(None).cast("bigint").alias("i"),
                F.lit(None).cast("bigint").alias("j"))
    )
    return bad_cells.unionByName(bad_tasks)


def _operand(tasks: DataFrame, cells: DataFrame, role_col: str, scale: str) -> DataFrame:
    """Cells of one operand of each task, scaled by ``scale``."""
    t = tasks.select("task_id", F.col(role_col).alias("mat_id"), F.col(scale).alias("_s"))
    return t.join(cells, "mat_id").select("task_id", "i", "j", (F.col("_s") * F.col("value")).alias("value"))


def _nonzero(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("value").alias("value")).where(F.col("value") != 0)


def _joined(left: DataFrame, right: DataFrame, keys: list[str], split_by: str) -> DataFrame:
    """``left`` joined with ``right`` on ``keys``, dense keys in as many parts as their products need.

    Cells of ``left`` with a dense key are dealt by ``split_by``, and those of
    ``right`` go along with every part.  Other keys are neither split nor copied.
    """
    sizes = [side.groupBy(*keys).agg(F.count("*").alias(n)) for side, n in ((left, "n"), (right, "m"))]
    products = F.col("n") * F.col("m")
    dense = sizes[0].join(sizes[1], keys).where(products > PRODUCTS).select(
        *keys, F.least("n", F.ceil(products / PRODUCTS)).alias("parts"))
    if dense.isEmpty():
        return left.join(right, keys)
    parts = F.coalesce("parts", F.lit(1))
    dealt = left.join(dense, keys, "left").withColumn("part", F.pmod(F.xxhash64(split_by), parts)).drop("parts")
    copied = right.join(dense, keys, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(copied, [*keys, "part"]).drop("part")


def add(tasks: DataFrame, cells: DataFrame) -> DataFrame:
    """``alpha*A + beta*B`` per fitting add task."""
    t = tasks.where((F.col("op") == "add") & F.col("fits"))
    parts = _operand(t.where(F.col("alpha") != 0), cells, "a_id", "alpha").unionByName(
        _operand(t.where(F.col("beta") != 0), cells, "b_id", "beta"))
    return _nonzero(parts, ["task_id", "i", "j"])


def gram(tasks: DataFrame, cells: DataFrame) -> DataFrame:
    """``alpha * A^T A`` per fitting gram task: both triangles."""
    t = tasks.where((F.col("op") == "gram") & F.col("fits") & (F.col("alpha") != 0))
    a = _operand(t, cells, "a_id", "alpha")
    left = a.select("task_id", F.col("i").alias("r"), F.col("j").alias("p"), F.col("value").alias("x"))
    right = (cells.join(t.select("task_id", F.col("a_id").alias("mat_id")), "mat_id")
             .select("task_id", F.col("i").alias("r"), F.col("j").alias("q"), F.col("value").alias("y")))
    prods = _joined(left, right, ["task_id", "r"], "p").select(
        "task_id", F.col("p").alias("i"), F.col("q").alias("j"), (F.col("x") * F.col("y")).alias("value"))
    return _nonzero(prods, ["task_id", "i", "j"])


def gemv(tasks: DataFrame, cells: DataFrame) -> DataFrame:
    """``alpha*A*x + beta*y`` per fitting gemv task, one row per nonzero i."""
    t = tasks.where((F.col("op") == "gemv") & F.col("fits"))
    a = _operand(t.where(F.col("alpha") != 0), cells, "a_id", "alpha")
    x = (cells.join(t.where(F.col("alpha") != 0).select("task_id", F.col("b_id").alias("mat_id")), "mat_id")
         .select("task_id", F.col("i").alias("j"), F.col("value").alias("xv")))
    ax = _joined(a, x, ["task_id", "j"], "i").select("task_id", "i", (F.col("value") * F.col("xv")).alias("value"))
    y = _operand(t.where(F.col("c_id").isNotNull() & (F.col("beta") != 0)), cells, "c_id", "beta").select(
        "task_id", "i", "value")
    return _nonzero(ax.unionByName(y), ["task_id", "i"])


def gemm(tasks: DataFrame, cells: DataFrame) -> DataFrame:
    """``alpha*A*B + beta*C`` per fitting gemm task."""
    t = tasks.where((F.col("op") == "gemm") & F.col("fits"))
    live = t.where(F.col("alpha") != 0)
    a = _operand(live, cells, "a_id", "alpha").select("task_id", "i", F.col("j").alias("t"),
                                                      F.col("value").alias("av"))
    b = (cells.join(live.select("task_id", F.col("b_id").alias("mat_id")), "mat_id")
         .select("task_id", F.col("i").alias("t"), "j", F.col("value").alias("bv")))
    ab = _joined(a, b, ["task_id", "t"], "i").select("task_id", "i", "j", (F.col("av") * F.col("bv")).alias("value"))
    c = _operand(t.where(F.col("c_id").isNotNull() & (F.col("beta") != 0)), cells, "c_id", "beta")
    return _nonzero(ab.unionByName(c), ["task_id", "i", "j"])


def feature_gram(df: DataFrame, features: list[str]) -> DataFrame:
    """``sum x x^T`` over rows, all cells including zeros, in one aggregation
    of the upper triangle mirrored into both."""
    sums = {}
    aggs = []
    for p in range(len(features)):
        for q in range(p, len(features)):
            name = f"g{p}_{q}"
            aggs.append(F.sum(F.col(features[p]).cast("double") * F.col(features[q]).cast("double")).alias(name))
            sums[(p, q)] = sums[(q, p)] = name
    entries = [
        F.struct(F.lit(p).cast("bigint").alias("i"), F.lit(q).cast("bigint").alias("j"),
                 F.lit(features[p]).alias("row_a"), F.lit(features[q]).alias("row_b"),
                 F.coalesce(F.col(sums[(p, q)]), F.lit(0.0)).alias("value"))
        for p in range(len(features)) for q in range(len(features))
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))
