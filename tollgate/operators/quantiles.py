"""Exact and approximate quantiles.

``exact_quantiles`` returns the linearly interpolated quantile at position
``(n - 1) * p`` of the sorted values, the definition ``describe`` uses.  Spark's exact
``percentile`` aggregate would merge every distinct value of a group into one task, so
this operator takes two passes, however the values are distributed:

1. a bounded sketch per group gives two pivots around each wanted rank;
2. values between the pivots are counted one by one and all others per gap between pivots.
   Running counts then say which value has a wanted rank.

About six values in ``accuracy`` lie between the pivots of a rank, so little is shuffled
and sorted; a value that holds a third of all rows is one counted value.  The number of
groups is expected to be modest (columns of a table, categories), since one row per group passes
through the driver; per-entity profiles whose groups are bounded by construction use Spark's
``percentile`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.session import local_frame

ACCURACY = 10_000
MAX_BROADCAST_GROUPS = 200_000


def pivots(value: Column, probs: Sequence[float], accuracy: int = ACCURACY) -> Column:
    """An aggregate: values a little below and above each quantile, all the lower ones first.

    The sketch is at most one rank in ``accuracy`` off; three are left on either side.
    """
    around = [min(max(p + side * 3 / accuracy, 0.0), 1.0) for side in (-1, 1) for p in probs]
    return F.percentile_approx(value, F.array(*[F.lit(p) for p in around]), accuracy)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    stats: list | None = None, accuracy: int = ACCURACY) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Returns ``keys..., p, value``; ``value`` is null for a group without non-null values.
    ``stats`` may pass the first pass's rows: the keys, ``n`` and ``pivots``.
    """
    spark, keys, probs = df.sparkSession, list(keys), [float(p) for p in probs]
    base = df.select(*keys, F.col(value).cast("double").alias("_v"))
    if stats is None:
        stats = base.groupBy(*keys).agg(F.count("_v").alias("n"), pivots(F.col("_v"), probs, accuracy).alias("pivots")).collect()
    groups = local_frame(spark, [(*[r[k] for k in keys], r["n"], r["pivots"]) for r in stats], T.StructType(
        [*[T.StructField(f"_k{i}", base.schema[k].dataType) for i, k in enumerate(keys)],
         T.StructField("_n", T.LongType()), T.StructField("_pivots", T.ArrayType(T.DoubleType()))]))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & base[k].eqNullSafe(groups[f"_k{i}"])
    joined = base.join(F.broadcast(groups) if len(stats) <= MAX_BROADCAST_GROUPS else groups, same)

    v, low = F.col("_v"), lambda i: F.get("_pivots", F.lit(i))
    near = F.lit(False)
    for i in range(len(probs)):
        near = near | ((v >= low(i)) & (v <= low(i + len(probs))))
    near = F.coalesce(near, F.lit(False))
    passed = F.array_max(F.filter(F.slice("_pivots", len(probs) + 1, len(probs)), lambda pivot: pivot < v))
    counted = joined.groupBy(*keys, "_n", (~near).alias("_gap"), F.when(near, v).otherwise(passed).alias("_at")).agg(
        F.count("_v").alias("_c"), F.min("_v").alias("_first"), F.max("_v").alias("_last"))
    order = Window.partitionBy(*keys).orderBy(F.col("_at").asc_nulls_first(), "_gap")
    before = F.coalesce(F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = counted.withColumn("_before", before)

    # The next value behind a pivot starts a gap, and the last one before a pivot ends one.
    rank = F.col("_rank")
    found = (F.when(rank == F.col("_before"), F.col("_first"))
             .when(rank == F.col("_before") + F.col("_c") - 1, F.col("_last")).when(~F.col("_gap"), F.col("_at")))
    place = lambda p: (F.greatest(F.col("_n") - 1, F.lit(0))) * F.lit(p)
    wanted = F.array(*[F.struct(F.lit(p).alias("p"), (F.floor(place(p)) + up).alias("_rank"), F.lit(up).alias("_up"),
                                (place(p) - F.floor(place(p))).alias("_part")) for p in probs for up in (0, 1)])
    held = F.filter(wanted, lambda w: (F.col("_n") == 0) | ((w["_rank"] >= F.col("_before")) & (w["_rank"] < F.col("_before") + F.col("_c"))))
    picked = placed.select("*", F.inline(held)).groupBy(*keys, "p").agg(
        F.max(F.when(F.col("_up") == 0, found)).alias("_a"), F.max(F.when(F.col("_up") == 1, found)).alias("_b"),
        F.first("_part").alias("_part"))
    between = F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_part")
    return picked.select(*keys, "p", F.when(F.col("_part") == 0, F.col("_a")).otherwise(between).alias("value"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from a bounded sketch per group (``percentile_approx``).

    The rank error is at most ``n / accuracy``.  Returns ``keys..., p, n, value``.
    """
    keys = list(keys)
    arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), arr, accuracy).alias("_q"))
    return (agg.select(*keys, "n", F.posexplode(F.coalesce("_q", F.array_repeat(F.lit(None).cast("double"), len(probs)))))
            .select(*keys, F.element_at(arr, F.col("pos") + 1).alias("p"), "n", F.col("col").alias("value")))
