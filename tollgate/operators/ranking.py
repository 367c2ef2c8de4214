"""Ranking and top-k.

``global_rank`` numbers every row of a table in a total order without funnelling the
table through one task: a distributed range-partitioned sort, then each partition's
rows are numbered locally and shifted by the row counts of the partitions before it.
Only one count per partition is combined (broadcast), so the work scales with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based rank in the given (unique) total order.

    The sorted frame is written to the shared folder with its partition ids and
    positions, so they are fixed before they are used twice (for the counts and for
    the ranks).
    """
    from tollgate.session import materialize

    positioned = materialize(df.orderBy(*order)
                             .withColumn("_pid", F.spark_partition_id())
                             .withColumn("_pos", F.monotonically_increasing_id()), "ranked")
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = counts.select("_pid", "_first", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    ranked = positioned.join(F.broadcast(offsets), "_pid")
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
    return ranked.withColumn(rank_col, rank).drop("_pid", "_pos", "_first", "_offset")


def top_k(df: DataFrame, k: int, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, ranked 1..k (a top-k sort, not a full sort)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
