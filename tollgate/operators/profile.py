"""Table profiling: shape, null counts, summary statistics, histograms, value counts.

Each profile reads its input once with a single aggregation (Spark runs it as partial
aggregates on every task plus one tiny final merge) and then reshapes the one-row
result into one row per column with ``inline``; no per-column passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.operators.quantiles import ACCURACY, exact_quantiles, pivots
from tollgate.session import local_frame

QUARTILES = (0.25, 0.5, 0.75)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark type name, row and column counts."""
    n_cols = len(df.columns)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("column_type"),
                        F.col("n_rows"), F.lit(n_cols).alias("n_columns"))
               for i, f in enumerate(df.schema.fields)]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: null count, row count and null share (null on an empty table).

    Only SQL nulls count; a NaN is a value.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_null_{i}") for i, f in enumerate(df.schema.fields)]
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_null_{i}").alias("n_null"),
                        F.col("_n").alias("n_rows"),
                        F.try_divide(F.col(f"_null_{i}").cast("double"), F.col("_n")).alias("null_share"))
               for i, f in enumerate(df.schema.fields)]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def all_null_columns(df: DataFrame) -> DataFrame:
    """Columns null on every row; none for an empty table."""
    counts = null_counts(df)
    return counts.where((F.col("n_rows") > 0) & (F.col("n_null") == F.col("n_rows"))).select("column_name")


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Drop every entirely null column (one aggregation decides which)."""
    names = [r["column_name"] for r in all_null_columns(df).collect()]
    return df.drop(*names)


def value_counts(df: DataFrame, column: str, share: bool = True) -> DataFrame:
    """Rows per distinct value (nulls form their own group), with the share of all rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    if not share:
        return counts
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_rows") / total)


def to_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``column_name``/``value`` rows (values as double)."""
    cast = df.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), "column_name", "value")


def describe(df: DataFrame, columns: Sequence[str], accuracy: int = ACCURACY) -> DataFrame:
    """Summary statistics per column, nulls skipped.

    n, mean, sample std (null when n < 2), min, interpolated quartiles, max.  A column
    without values has n 0 and nulls.  ``df`` is read twice, so a costly one should be written first.
    """
    def summary(c: str) -> Column:
        v = F.col(f"`{c}`").cast("double")
        return F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                        F.min(v).alias("min"), F.max(v).alias("max"), pivots(v, QUARTILES, accuracy).alias("pivots"))

    totals = df.agg(F.array(*[summary(c) for c in columns]).alias("all")).select(F.inline("all"))
    stats = totals.collect()
    quartiles = (exact_quantiles(to_long(df, columns), ["column_name"], "value", QUARTILES, stats=stats)
                 .groupBy("column_name").agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
                                               for p, name in zip(QUARTILES, ("q25", "q50", "q75"))]))
    listed = local_frame(df.sparkSession, [tuple(r) for r in stats], totals.schema)
    place = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return (listed.join(quartiles, "column_name", "left").orderBy(place)
            .select("column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max"))


def equal_width_bins(df: DataFrame, column: str, bins: int = 100) -> tuple[DataFrame, float, float, float]:
    """Assign each row a bin 1..bins of equal width from min to max of ``column``.

    The maximum falls in the last bin; a constant column spans ``value +- 0.5``.
    Returns the frame with a ``bin`` column, and ``lo``, ``hi``, ``width``.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df.withColumn("bin", F.lit(None).cast("int")), None, None, None
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col(column) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    return df.withColumn("bin", b), lo, hi, width


def all_bins(spark, bins: int) -> DataFrame:
    return spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))


def histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Counts in ``bins`` equal-width bins, empty bins included: bin, lower, upper, n_rows."""
    binned, lo, _hi, width = equal_width_bins(df, column, bins)
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_rows"))
    frame = all_bins(df.sparkSession, bins)
    if lo is None:
        lower = upper = F.lit(None).cast("double")
    else:
        lower = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
        upper = F.lit(lo) + F.col("bin") * F.lit(width)
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
