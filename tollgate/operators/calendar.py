"""Weekly aggregation over a complete calendar.

Rows are bucketed by the Sunday closing their Monday-to-Sunday week and aggregated
(partial plus final aggregation).  The calendar of weeks is then generated from the
first and last week of the small aggregated result, so weeks without rows appear too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.dates import week_end


def weekly(df: DataFrame, date_col: str, aggs: Sequence[Column], group_cols: Sequence[str] = (),
           zero_fill: Sequence[str] = (), span: DataFrame | None = None) -> DataFrame:
    """Aggregate per week (and group), with every week from first to last present.

    ``span`` optionally supplies ``group_cols..., _first, _last`` week bounds (for
    example the full date range when only some rows are aggregated).
    """
    group_cols = list(group_cols)
    per_week = (df.withColumn("week_end", week_end(F.col(date_col)))
                .groupBy(*group_cols, "week_end").agg(*aggs))
    if span is None:
        span = per_week.groupBy(*group_cols).agg(F.min("week_end").alias("_first"),
                                                 F.max("week_end").alias("_last"))
    calendar = span.select(*group_cols, F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    out = calendar.join(per_week, [*group_cols, "week_end"], "left")
    for c in zero_fill:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(out.schema[c].dataType)))
    return out


def week_span(df: DataFrame, date_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """First and last week of the dates in ``df`` (per group)."""
    return df.groupBy(*group_cols).agg(week_end(F.min(date_col)).alias("_first"),
                                       week_end(F.max(date_col)).alias("_last"))
