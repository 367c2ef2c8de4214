"""Connected components by alternating large-star and small-star steps.

Every step is a grouping and a join over the edges, so no component is ever gathered in
one task or on the driver, and a node with very many edges is a skewed join that adaptive
execution splits.  The edges of each step are written to the shared folder, which cuts
the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.session import materialize


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node of an edge between two different nodes; root is the smallest.

    Edges with a null end and edges of a node to itself are left out, repeated ones count
    once.  No edges give an empty table.
    """
    a, b = F.col(left), F.col(right)
    stars = materialize(edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                        .distinct(), "edges")
    while not _is_settled(stars):
        stars = materialize(_small_star(_large_star(stars)), "edges")
    return stars.union(stars.select("root", "root").distinct())


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root and no root hangs on another node."""
    ends = (edges.select("node", F.lit(1).alias("below"), F.lit(0).alias("above"))
            .union(edges.select("root", F.lit(0), F.lit(1)))
            .groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")))
    return ends.filter(F.col("below") + F.col("above") > 1).filter("below > 0").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on the smallest node next to it."""
    both = edges.union(edges.select("root", "node")).toDF("at", "next")
    least = both.groupBy("at").agg(F.min("next").alias("least"))
    return (both.filter(F.col("next") > F.col("at")).join(least, "at")
            .select(F.col("next").alias("node"), F.least("at", "least").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").filter(F.col("root") != F.col("least")).select("root", "least")
    return moved.union(least).toDF("node", "root").distinct()
