"""Connected components of a link table, by randomised contraction.

Every round lets each vertex point at the smallest vertex next to it and then
replaces both ends of every link by what they point at.  The first rounds
order vertices by id, which folds a star around its smallest id at once; later
rounds order them by a hash that changes with the round, so the number of
vertices with links left falls by a constant factor per round whatever the
shape of the graph.  Links, pointers and components stay in written tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.session import cut_lineage

ROUNDS_BY_ID = 2


def _order(c: Column, round_no: int) -> Column:
    return c if round_no < ROUNDS_BY_ID else F.xxhash64(c, F.lit(round_no))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked vertex.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats and
    links of a vertex to itself don't matter, and rows with a null end are
    ignored.  Returns ``(vertex, component)`` with the smallest id that the
    vertex reaches, one row for each vertex with a link to another one.  An
    empty table gives an empty result.
    """
    edges = cut_lineage(links.where("a <> b").select("a", "b").distinct(), "links")
    pointers = []
    while not edges.isEmpty():
        k = len(pointers)
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("vertex"), F.col("b").alias("near")),
            F.struct(F.col("b").alias("vertex"), F.col("a").alias("near")))).alias("e")).select("e.*")
        near = ends.groupBy("vertex").agg(F.min_by("near", _order(F.col("near"), k)).alias("near"))
        points = cut_lineage(near.select("vertex", F.when(
            _order(F.col("near"), k) < _order(F.col("vertex"), k), F.col("near")
        ).otherwise(F.col("vertex")).alias("target")), "pointers")
        pointers.append(points)
        edges = cut_lineage(
            edges.join(points.toDF("a", "to_a"), "a").join(points.toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not pointers:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    root = pointers.pop()
    while pointers:
        later = root.toDF("target", "root")
        root = pointers.pop().join(later, "target", "left").select(
            "vertex", F.coalesce("root", "target").alias("target"))
    smallest = root.groupBy("target").agg(F.min("vertex").alias("component"))
    return cut_lineage(root.join(smallest, "target").select("vertex", "component"), "components")
