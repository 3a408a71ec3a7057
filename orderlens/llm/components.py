"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all nodes of ``a``-``b`` edges.

    Every node repeatedly takes the least root among its neighbours and passes it on to its old root, so whole groups
    move at once; then it takes that root's own root. Each round is written to the shared folder, which cuts the
    lineage and lets the joins split nodes with very many edges. An empty graph gives no rows.
    """
    edges = edges.where("a != b").select("a", "b")
    edges = written(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    roots = written(
        edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")), "roots"
    )
    while True:
        near = (
            edges.join(roots.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("lower"))
        lower = written(lower, "lower-roots")
        if lower.where("root != lower").isEmpty():
            return roots
        moved = lower.select("node", "lower").unionByName(lower.select(F.col("root").alias("node"), "lower"))
        parents = written(moved.groupBy(F.col("node").alias("lower")).agg(F.min("lower").alias("next")), "parents")
        roots = written(lower.join(parents, "lower").select("node", F.col("next").alias("root")), "roots")
