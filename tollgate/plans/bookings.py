"""Booking analytics over the vehicle booking history.

Every job starts from ``prepared_bookings``: one row per vehicle-day (repeated rows
dropped by a hash aggregation over just the columns the job reads), the date parsed, the category
trimmed and lower-cased and ``host_revenue = price * is_booked`` added.  The jobs are
single-key aggregations (partial aggregation on every task, one shuffle of partial
results), top-k sorts, and weekly buckets over a generated calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators import calendar, profile, quantiles, ranking
from tollgate.session import materialize, new_output_dir
from tollgate.sources.tables import BOOKING_HISTORY, read_table, write_table

BOOKING_COLUMNS = ["vehicle_id", "date", "tmv", "category", "demand_supply_ratio", "price",
                   "is_booked", "host_revenue"]


def normalise_category(c):
    """Category with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


# Raw columns each prepared column is computed from.
_RAW_SOURCES = {"vehicle_id": ("vehicle_id",), "date": ("date",), "tmv": ("tmv",),
                "category": ("category_grouped",), "demand_supply_ratio": ("demand_supply_ratio",),
                "price": ("price",), "is_booked": ("is_booked",), "host_revenue": ("price", "is_booked")}


def prepared_bookings(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (vehicle_id, date), ready for analysis.

    Rows sharing ``vehicle_id`` and ``date`` are identical copies, so ``distinct`` over
    the raw columns a job needs removes them: a hash aggregation on those columns that
    also lets the scan read only them.  ``columns`` picks the prepared columns wanted
    (the key is always included).
    """
    wanted = [c for c in BOOKING_COLUMNS if columns is None or c in columns or c in ("vehicle_id", "date")]
    raw_cols = list(dict.fromkeys(r for c in wanted for r in _RAW_SOURCES[c]))
    dedup = raw.select(*raw_cols).distinct()
    exprs = {
        "vehicle_id": F.col("vehicle_id").cast("bigint"),
        "date": F.to_date("date"),
        "tmv": F.col("tmv").cast("double"),
        "category": normalise_category(F.col("category_grouped")),
        "demand_supply_ratio": F.col("demand_supply_ratio").cast("double"),
        "price": F.col("price").cast("double"),
        "is_booked": F.col("is_booked").cast("int"),
        "host_revenue": (F.col("price") * F.col("is_booked")).cast("double"),
    }
    return dedup.select(*[exprs[c].alias(c) for c in wanted])


def load_bookings(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return prepared_bookings(read_table(spark, data_dir, BOOKING_HISTORY), columns)


def prepare_bookings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the prepared booking table and return it as read back."""
    path = output_dir or new_output_dir(spark, "prepared_bookings")
    write_table(load_bookings(spark, data_dir), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Aggregations

def category_stats_of(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("price").alias("mean_price"),
        F.avg("demand_supply_ratio").alias("mean_demand_supply_ratio"),
        F.avg("is_booked").cast("double").alias("booking_rate"))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed price, mean demand ratio and booking rate per category."""
    cols = ["category", "price", "demand_supply_ratio", "is_booked"]
    return category_stats_of(load_bookings(spark, data_dir, cols))


def demand_curve_of(bookings: DataFrame) -> DataFrame:
    return (bookings.where(F.col("price").isNotNull()).groupBy("price")
            .agg(F.sum("is_booked").cast("bigint").alias("bookings"),
                 F.count(F.lit(1)).alias("n_days")))


def demand_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bookings at each distinct listed price."""
    return demand_curve_of(load_bookings(spark, data_dir, ["price", "is_booked"]))


def demand_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the price axis and the bookings axis of the demand curve."""
    curve = materialize(demand_curve(spark, data_dir), "demand_curve")
    stats = profile.describe(curve, ["price", "bookings"])
    return stats.withColumnRenamed("column_name", "axis")


def revenue_by_vehicle_of(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("vehicle_id").agg(
        F.coalesce(F.sum("host_revenue"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("is_booked").cast("bigint").alias("n_booked"))


def revenue_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total host revenue per vehicle, vehicles never booked included at 0."""
    return revenue_by_vehicle_of(load_bookings(spark, data_dir, ["host_revenue", "is_booked"]))


def weekly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and summed demand ratio per Monday-Sunday week, empty weeks as 0."""
    out = calendar.weekly(
        load_bookings(spark, data_dir, ["is_booked", "demand_supply_ratio"]), "date",
        [F.sum("is_booked").cast("bigint").alias("bookings"),
         F.sum("demand_supply_ratio").alias("demand_supply_ratio_sum")],
        zero_fill=["bookings", "demand_supply_ratio_sum"])
    return out.select("week_end", "bookings", "demand_supply_ratio_sum")


def weekly_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed price per week, null for weeks without rows."""
    out = calendar.weekly(load_bookings(spark, data_dir, ["price"]), "date", [F.avg("price").alias("mean_price")])
    return out.select("week_end", "mean_price")


def weekly_bookings_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bookings and demand ratio per category, over each category's own range."""
    out = calendar.weekly(
        load_bookings(spark, data_dir, ["category", "is_booked", "demand_supply_ratio"]), "date",
        [F.sum("is_booked").cast("bigint").alias("bookings"),
         F.sum("demand_supply_ratio").alias("demand_supply_ratio_sum")],
        group_cols=["category"], zero_fill=["bookings", "demand_supply_ratio_sum"])
    return out.select("category", "week_end", "bookings", "demand_supply_ratio_sum")


def weekly_booking_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listed days that were booked, per category and week of the category's own range.

    A week without listed days has ``n_days`` 0 and no rate.
    """
    out = calendar.weekly(
        load_bookings(spark, data_dir, ["category", "is_booked"]), "date",
        [F.count(F.lit(1)).alias("n_days"), F.avg("is_booked").alias("booking_rate")],
        group_cols=["category"], zero_fill=["n_days"])
    return out.select("category", "week_end", "n_days", "booking_rate")


def vehicle_profile_of(bookings: DataFrame) -> DataFrame:
    """Per vehicle and column, summary statistics.

    A vehicle has at most one row per calendar day, so each group is bounded by the
    length of the calendar and Spark's exact ``percentile`` aggregate is safe here.
    """
    long = profile.to_long(bookings, ["price", "demand_supply_ratio"], ids=["vehicle_id"])
    q = F.percentile("value", F.array(*[F.lit(p) for p in profile.QUARTILES]))
    agg = long.groupBy("vehicle_id", "column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        q.alias("_q"), F.max("value").alias("max"))
    return agg.select("vehicle_id", "column_name", "n", "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")


def vehicle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, statistics of its listed price and of its demand-supply ratio."""
    return vehicle_profile_of(load_bookings(spark, data_dir, ["price", "demand_supply_ratio"]))


def booking_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the prepared history by date, then vehicle."""
    return load_bookings(spark, data_dir).orderBy("date", "vehicle_id").limit(n)


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The categories with the most vehicle-days."""
    counts = load_bookings(spark, data_dir, ["category"]).groupBy("category").agg(F.count(F.lit(1)).alias("n_days"))
    top = ranking.top_k(counts, k, [F.desc("n_days"), F.asc("category")])
    return top.select("rank", "category", "n_days")


def days_per_vehicle(bookings: DataFrame) -> DataFrame:
    """Distinct listed days per vehicle: prepared rows are unique per (vehicle_id, date),
    so a row count is exact and needs no second aggregation level."""
    return bookings.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n_days"))


def top_vehicles_of(bookings: DataFrame, k: int = 10) -> DataFrame:
    top = ranking.top_k(days_per_vehicle(bookings), k, [F.desc("n_days"), F.asc("vehicle_id")])
    return top.select("rank", "vehicle_id", "n_days")


def top_vehicles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The vehicles with the most listed days."""
    return top_vehicles_of(load_bookings(spark, data_dir, []), k)


_DESCRIBED = ["tmv", "demand_supply_ratio", "price", "is_booked"]


def describe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of market value, demand ratio, price and booking flag."""
    return profile.describe(materialize(load_bookings(spark, data_dir, _DESCRIBED), "described_bookings"), _DESCRIBED)


def booking_rate_by_price_bin(spark: SparkSession, data_dir: str, width: float = 10.0) -> DataFrame:
    """Booking rate per listed-price band ``[bin_lower, bin_lower + width)``."""
    b = load_bookings(spark, data_dir, ["price", "is_booked", "demand_supply_ratio"]).where(F.col("price").isNotNull())
    lower = (F.lit(width) * F.floor(F.col("price") / F.lit(width))).cast("double")
    return (b.groupBy(lower.alias("bin_lower"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("is_booked").cast("bigint").alias("n_booked"),
                 F.avg("demand_supply_ratio").alias("mean_demand_supply_ratio"))
            .select("bin_lower", "n_days", "n_booked",
                    (F.col("n_booked") / F.col("n_days")).alias("booking_rate"),
                    "mean_demand_supply_ratio"))


def approx_booking_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of price, demand ratio and market value from bounded sketches."""
    cols = ["price", "demand_supply_ratio", "tmv"]
    long = profile.to_long(load_bookings(spark, data_dir, cols), cols)
    return quantiles.approx_quantiles(long, ["column_name"], "value", profile.QUARTILES).select(
        "column_name", "p", "n", "value")


def revenue_ranking_of(bookings: DataFrame) -> DataFrame:
    revenue = revenue_by_vehicle_of(bookings).select("vehicle_id", "revenue")
    ranked = ranking.global_rank(revenue, [F.asc("revenue"), F.asc("vehicle_id")])
    return ranked.select("rank", "vehicle_id", "revenue")


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vehicles ranked from lowest to highest revenue."""
    return revenue_ranking_of(load_bookings(spark, data_dir, ["host_revenue", "is_booked"]))


def vehicle_category_of(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("vehicle_id").agg(F.min_by("category", "date").alias("category"))


def vehicle_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's category on its first listed day."""
    return vehicle_category_of(load_bookings(spark, data_dir, ["category"]))


def vehicle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price and demand ratio of the most-listed vehicle, in date order."""
    bookings = load_bookings(spark, data_dir, ["price", "demand_supply_ratio"])
    leader = top_vehicles_of(bookings, 1).select("vehicle_id")
    rows = bookings.join(F.broadcast(leader), "vehicle_id")
    seq = F.row_number().over(Window.partitionBy("vehicle_id").orderBy("date")).cast("int")
    return rows.select(seq.alias("seq"), "vehicle_id", "date", "price", "demand_supply_ratio")


def earner_extremes_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, revenue and price/ratio spread of the lowest and highest earner."""
    bookings = load_bookings(spark, data_dir, ["category", "price", "demand_supply_ratio", "host_revenue",
                                               "is_booked"])
    revenue = revenue_by_vehicle_of(bookings)
    order = F.struct("revenue", "vehicle_id")
    ends = revenue.agg(F.min_by("vehicle_id", order).alias("lowest"),
                       F.max_by("vehicle_id", order).alias("highest"))
    which = ends.select(F.inline(F.array(
        F.struct(F.lit("lowest").alias("which"), F.col("lowest").alias("vehicle_id")),
        F.struct(F.lit("highest").alias("which"), F.col("highest").alias("vehicle_id")))))
    which = F.broadcast(which)
    rows = bookings.join(which.select("vehicle_id").distinct(), "vehicle_id")
    spread = rows.groupBy("vehicle_id").agg(
        F.avg("price").alias("price_mean"), F.stddev_samp("price").alias("price_std"),
        F.avg("demand_supply_ratio").alias("ratio_mean"),
        F.stddev_samp("demand_supply_ratio").alias("ratio_std"),
        F.min_by("category", "date").alias("category"),
        F.coalesce(F.sum("host_revenue"), F.lit(0.0)).alias("revenue"))
    return which.join(spread, "vehicle_id").select(
        "which", "vehicle_id", "revenue", "category", "price_mean", "price_std", "ratio_mean", "ratio_std")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the booking jobs, over a view named booking_history.

PREPARED_BOOKINGS_SQL = """
SELECT DISTINCT vehicle_id, CAST(date AS DATE) AS date, tmv,
       lower(trim(category_grouped)) AS category, demand_supply_ratio, price, is_booked,
       price * is_booked AS host_revenue
FROM booking_history
"""

_WITH = f"WITH b AS ({PREPARED_BOOKINGS_SQL})\n"

CATEGORY_STATS_SQL = _WITH + """
SELECT category, count(*) AS n_days, avg(price) AS mean_price,
       avg(demand_supply_ratio) AS mean_demand_supply_ratio, avg(is_booked) AS booking_rate
FROM b GROUP BY category
"""

DEMAND_CURVE_SQL = _WITH + """
SELECT price, sum(is_booked) AS bookings, count(*) AS n_days FROM b
WHERE price IS NOT NULL GROUP BY price
"""

REVENUE_BY_VEHICLE_SQL = _WITH + """
SELECT vehicle_id, coalesce(sum(host_revenue), 0) AS revenue, count(*) AS n_days,
       sum(is_booked) AS n_booked
FROM b GROUP BY vehicle_id
"""

_WEEKS = """
wk AS (SELECT *, CAST(date + ((7 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end FROM b),
cal AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE)
        AS week_end FROM wk)
"""

WEEKLY_BOOKINGS_SQL = _WITH + "," + _WEEKS + """
SELECT cal.week_end, coalesce(sum(wk.is_booked), 0) AS bookings,
       coalesce(sum(wk.demand_supply_ratio), 0) AS demand_supply_ratio_sum
FROM cal LEFT JOIN wk USING (week_end) GROUP BY cal.week_end
"""

WEEKLY_MEAN_PRICE_SQL = _WITH + "," + _WEEKS + """
SELECT cal.week_end, avg(wk.price) AS mean_price
FROM cal LEFT JOIN wk USING (week_end) GROUP BY cal.week_end
"""

WEEKLY_BOOKINGS_BY_CATEGORY_SQL = _WITH + """,
wk AS (SELECT *, CAST(date + ((7 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end FROM b),
cal AS (SELECT category, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE)
        AS week_end FROM wk GROUP BY category)
SELECT cal.category, cal.week_end, coalesce(sum(wk.is_booked), 0) AS bookings,
       coalesce(sum(wk.demand_supply_ratio), 0) AS demand_supply_ratio_sum
FROM cal LEFT JOIN wk ON cal.category = wk.category AND cal.week_end = wk.week_end
GROUP BY cal.category, cal.week_end
"""

WEEKLY_BOOKING_RATE_BY_CATEGORY_SQL = _WITH + """,
wk AS (SELECT *, CAST(date + ((7 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end FROM b),
cal AS (SELECT category, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE)
        AS week_end FROM wk GROUP BY category)
SELECT cal.category, cal.week_end, count(wk.vehicle_id) AS n_days, avg(wk.is_booked) AS booking_rate
FROM cal LEFT JOIN wk ON cal.category = wk.category AND cal.week_end = wk.week_end
GROUP BY cal.category, cal.week_end
"""

VEHICLE_PROFILE_SQL = _WITH + """,
l AS (SELECT vehicle_id, 'price' AS column_name, price AS value FROM b
      UNION ALL SELECT vehicle_id, 'demand_supply_ratio', demand_supply_ratio FROM b)
SELECT vehicle_id, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY vehicle_id, column_name
"""

BOOKING_HEAD_SQL = _WITH + "SELECT * FROM b ORDER BY date, vehicle_id LIMIT 5"

TOP_CATEGORIES_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY n_days DESC, category) AS INTEGER) AS rank, category, n_days
FROM (SELECT category, count(*) AS n_days FROM b GROUP BY category)
ORDER BY rank LIMIT 10
"""

TOP_VEHICLES_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY n_days DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id, n_days
FROM (SELECT vehicle_id, count(DISTINCT date) AS n_days FROM b GROUP BY vehicle_id)
ORDER BY rank LIMIT 10
"""

_DESCRIBE_COLUMNS = ("tmv", "demand_supply_ratio", "price", "is_booked")

DESCRIBE_BOOKINGS_SQL = _WITH + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM b
""" for c in _DESCRIBE_COLUMNS)

DEMAND_CURVE_SUMMARY_SQL = _WITH + """,
d AS (SELECT price, sum(is_booked) AS bookings FROM b WHERE price IS NOT NULL GROUP BY price)
SELECT 'price' AS axis, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50, quantile_cont(price, 0.75) AS q75,
       max(price) AS max FROM d
UNION ALL
SELECT 'bookings', count(bookings), avg(bookings), stddev_samp(bookings), min(bookings),
       quantile_cont(bookings, 0.25), quantile_cont(bookings, 0.5), quantile_cont(bookings, 0.75),
       max(bookings) FROM d
"""

BOOKING_RATE_BY_PRICE_BIN_SQL = _WITH + """
SELECT 10 * floor(price / 10) AS bin_lower, count(*) AS n_days, sum(is_booked) AS n_booked,
       sum(is_booked) / count(*) AS booking_rate, avg(demand_supply_ratio) AS mean_demand_supply_ratio
FROM b WHERE price IS NOT NULL GROUP BY 1
"""

REVENUE_RANKING_SQL = _WITH + """
SELECT row_number() OVER (ORDER BY revenue, vehicle_id) AS rank, vehicle_id, revenue
FROM (SELECT vehicle_id, coalesce(sum(host_revenue), 0) AS revenue FROM b GROUP BY vehicle_id)
"""

VEHICLE_CATEGORY_SQL = _WITH + "SELECT vehicle_id, arg_min(category, date) AS category FROM b GROUP BY vehicle_id"

VEHICLE_SERIES_SQL = _WITH + """,
top AS (SELECT vehicle_id FROM b GROUP BY vehicle_id ORDER BY count(DISTINCT date) DESC, vehicle_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS seq, vehicle_id, date, price, demand_supply_ratio
FROM b WHERE vehicle_id = (SELECT vehicle_id FROM top)
"""

EARNER_EXTREMES_PROFILE_SQL = _WITH + """,
r AS (SELECT vehicle_id, coalesce(sum(host_revenue), 0) AS revenue FROM b GROUP BY vehicle_id),
e AS (SELECT 'lowest' AS which, (SELECT vehicle_id FROM r ORDER BY revenue, vehicle_id LIMIT 1) AS vehicle_id
      UNION ALL
      SELECT 'highest', (SELECT vehicle_id FROM r ORDER BY revenue DESC, vehicle_id DESC LIMIT 1))
SELECT e.which, e.vehicle_id, r.revenue, arg_min(b.category, b.date) AS category,
       avg(b.price) AS price_mean, stddev_samp(b.price) AS price_std,
       avg(b.demand_supply_ratio) AS ratio_mean, stddev_samp(b.demand_supply_ratio) AS ratio_std
FROM e JOIN r USING (vehicle_id) JOIN b USING (vehicle_id)
GROUP BY e.which, e.vehicle_id, r.revenue
"""
