"""Dynamic pricing jobs.

The pricing rule (``tollgate.functions.pricing``) is a closed-form column expression,
so pricing a table is a single projection fused into whole-stage code generation: no
shuffle, no Python worker.  Requests are deduplicated by ``request_id`` first (one
hash aggregation) because copies and retries carry the same body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import pricing as P
from tollgate.operators import calendar
from tollgate.plans.bookings import PREPARED_BOOKINGS_SQL, load_bookings, normalise_category
from tollgate.session import new_output_dir
from tollgate.sources import requests as R
from tollgate.sources.tables import PRICE_REQUESTS, read_table, write_table

ASSUMED_SUPPLY = 30.0
REPRICE_COLUMNS = ["category", "price", "demand_supply_ratio"]


# ---------------------------------------------------------------------------
# Booking history at the listed and at the recommended price

def elastic_demand_of(bookings: DataFrame) -> DataFrame:
    demand = P.elastic_demand(F.col("demand_supply_ratio"), F.col("price"))
    return bookings.select("vehicle_id", "date", demand.alias("demand"))


def elastic_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled demand at each vehicle-day's listed price."""
    return elastic_demand_of(load_bookings(spark, data_dir, ["demand_supply_ratio", "price"]))


def expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled revenue per vehicle at its listed prices, and the pricing objective."""
    b = load_bookings(spark, data_dir, ["demand_supply_ratio", "price"])
    demand = P.elastic_demand(F.col("demand_supply_ratio"), F.col("price"))
    per_day = b.select("vehicle_id", "price", demand.alias("demand"))
    agg = per_day.groupBy("vehicle_id").agg(
        F.count("demand").alias("n_periods"),
        F.coalesce(F.sum(F.col("price") * F.col("demand")), F.lit(0.0)).alias("expected_revenue"))
    return agg.withColumn("objective", F.lit(-1.0) * F.col("expected_revenue") / F.lit(100.0))


def supply_slack(spark: SparkSession, data_dir: str, supply: float = ASSUMED_SUPPLY) -> DataFrame:
    """Spare supply at each vehicle-day's listed price and whether that price is feasible."""
    b = load_bookings(spark, data_dir, ["demand_supply_ratio", "price"])
    demand = P.elastic_demand(F.col("demand_supply_ratio"), F.col("price"))
    slack = F.lit(supply) - demand
    feasible = F.when(demand.isNotNull(), (slack >= 0) & (F.col("price") >= 0))
    return b.select("vehicle_id", "date", slack.alias("slack"), feasible.alias("feasible"))


def repriced_bookings(bookings: DataFrame, supply: float = ASSUMED_SUPPLY) -> DataFrame:
    price, feasible = P.recommended_price(F.col("demand_supply_ratio"), F.lit(supply))
    return bookings.select("vehicle_id", "date", "category", F.col("price").alias("listed_price"),
                           price.alias("recommended_price"), feasible.alias("feasible"))


def reprice_booking_history(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            supply: float = ASSUMED_SUPPLY) -> DataFrame:
    """Reprice every vehicle-day at an assumed supply; writes and returns the table."""
    path = output_dir or new_output_dir(spark, "repriced_bookings")
    write_table(repriced_bookings(load_bookings(spark, data_dir, REPRICE_COLUMNS), supply), path)
    return spark.read.parquet(path)


def repriced_vs_listed_by_category_of(repriced: DataFrame) -> DataFrame:
    both = F.col("listed_price").isNotNull() & F.col("recommended_price").isNotNull()
    diff = F.when(both, F.col("recommended_price") - F.col("listed_price"))
    return repriced.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("listed_price").alias("mean_listed"),
        F.avg("recommended_price").alias("mean_recommended"),
        F.avg(diff).alias("mean_difference"),
        F.avg(F.when(both, (F.col("recommended_price") > F.col("listed_price")).cast("double"))).alias("share_above"))


def repriced_vs_listed_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, mean listed price against mean recommended price at supply 30."""
    return repriced_vs_listed_by_category_of(repriced_bookings(load_bookings(spark, data_dir, REPRICE_COLUMNS)))


def expected_revenue_gain_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, modelled revenue at recommended prices against listed prices."""
    b = load_bookings(spark, data_dir, ["demand_supply_ratio", "price"])
    price, _ = P.recommended_price(F.col("demand_supply_ratio"), F.lit(ASSUMED_SUPPLY))
    rows = b.select("vehicle_id", "demand_supply_ratio", F.col("price").alias("listed_price"),
                    price.alias("recommended_price"))
    rows = rows.where(F.col("demand_supply_ratio").isNotNull() & F.col("listed_price").isNotNull()
                      & F.col("recommended_price").isNotNull() & (F.col("listed_price") > 0))
    d = F.col("demand_supply_ratio")
    listed_q = P.elastic_demand(d, F.col("listed_price"))
    return (rows.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.sum(F.col("listed_price") * listed_q).alias("listed_revenue"),
        F.sum(P.modelled_revenue(d, F.col("recommended_price"))).alias("recommended_revenue"),
        F.avg((listed_q <= F.lit(ASSUMED_SUPPLY)).cast("double")).alias("share_feasible_listed"))
        .select("vehicle_id", "n_periods", "listed_revenue", "recommended_revenue",
                (F.col("recommended_revenue") - F.col("listed_revenue")).alias("gain"),
                "share_feasible_listed"))


def weekly_revenue_at_recommended_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, actual host revenue beside revenue of the same bookings at recommended prices."""
    b = load_bookings(spark, data_dir, ["is_booked", "host_revenue", "demand_supply_ratio"])
    span = calendar.week_span(b, "date")
    price, _ = P.recommended_price(F.col("demand_supply_ratio"), F.lit(ASSUMED_SUPPLY))
    booked = b.where(F.col("is_booked") == 1).select("date", "host_revenue", price.alias("recommended_price"))
    out = calendar.weekly(
        booked, "date",
        [F.count(F.lit(1)).alias("n_booked"), F.sum("host_revenue").alias("actual_revenue"),
         F.sum("recommended_price").alias("repriced_revenue")],
        span=span, zero_fill=["n_booked", "actual_revenue", "repriced_revenue"])
    return out.select("week_end", "n_booked", "actual_revenue", "repriced_revenue")


# ---------------------------------------------------------------------------
# Price requests

def priced_requests_of(parsed: DataFrame) -> DataFrame:
    """Validity, recommended price and feasibility of parsed requests (plus the reason)."""
    d, s = F.col("demand"), F.col("supply")
    valid = (F.col("is_object") & F.col("rental_date").isNotNull() & P.inputs_valid(d, s))
    price, feasible = P.recommended_price(d, s)
    reason = (F.when(~F.col("is_object"), F.lit("bad_json"))
              .when(F.col("rental_date").isNull(), F.lit("bad_date"))
              .when(d.isNull() | s.isNull(), F.lit("missing_input"))
              .when((d < 0) | (s < 0), F.lit("negative_input")))
    return parsed.select("request_id", "body", "category_grouped", valid.alias("valid"),
                         F.when(valid, price).alias("price"), F.when(valid, feasible).alias("feasible"),
                         reason.alias("reason"))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests, parsed.  Copies and retries of a request carry the same body."""
    raw = read_table(spark, data_dir, PRICE_REQUESTS).select("request_id", "body")
    return R.parse_requests(raw.distinct())


def price_request_batch(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Price every distinct request; writes the priced table and returns it."""
    priced = priced_requests_of(load_requests(spark, data_dir)).select(
        "request_id", "valid", "price", "feasible")
    path = output_dir or new_output_dir(spark, "priced_requests")
    write_table(priced, path)
    return spark.read.parquet(path)


def bad_price_requests(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine of requests that cannot be priced, with the first failing reason."""
    bad = (priced_requests_of(load_requests(spark, data_dir)).where(~F.col("valid"))
           .select("request_id", "reason", "body"))
    path = output_dir or new_output_dir(spark, "bad_price_requests")
    write_table(bad, path)
    return spark.read.parquet(path)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of each distinct request."""
    return R.request_feature_columns(load_requests(spark, data_dir))


def priced_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request features plus the listed price, for requests that carry one."""
    parsed = load_requests(spark, data_dir).where(F.col("price").isNotNull())
    return R.request_feature_columns(parsed, extra=["price"])


def recommended_price_summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested category: priced requests, infeasible ones and the price spread.

    Recommended prices are whole numbers in [10, 150], so the exact median's buffer
    holds at most 141 distinct values per group.
    """
    priced = priced_requests_of(load_requests(spark, data_dir)).where(F.col("valid"))
    return (priced.groupBy(normalise_category(F.col("category_grouped")).alias("category")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(~F.col("feasible")).alias("n_infeasible"),
        F.avg("price").alias("mean_price"), F.min("price").alias("min_price"),
        F.percentile("price", F.lit(0.5)).alias("median_price"), F.max("price").alias("max_price")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views booking_history and price_requests.

_B = f"WITH b AS ({PREPARED_BOOKINGS_SQL})\n"
_RECOMMENDED_30 = ("CASE WHEN demand_supply_ratio IS NULL OR demand_supply_ratio < 0 THEN NULL "
                   "ELSE round_even(round_even(least(greatest(55 * sqrt(demand_supply_ratio / 30), 10), 150), 9), 0) END")

ELASTIC_DEMAND_SQL = _B + """
SELECT vehicle_id, date,
       CASE WHEN price > 0 AND demand_supply_ratio IS NOT NULL
            THEN demand_supply_ratio * pow(price / 55, -2) END AS demand
FROM b
"""

EXPECTED_REVENUE_SQL = _B + """,
d AS (SELECT vehicle_id, price, CASE WHEN price > 0 AND demand_supply_ratio IS NOT NULL
            THEN demand_supply_ratio * pow(price / 55, -2) END AS demand FROM b)
SELECT vehicle_id, count(demand) AS n_periods, coalesce(sum(price * demand), 0) AS expected_revenue,
       -1 * coalesce(sum(price * demand), 0) / 100 AS objective
FROM d GROUP BY vehicle_id
"""

SUPPLY_SLACK_SQL = _B + """,
d AS (SELECT vehicle_id, date, price, CASE WHEN price > 0 AND demand_supply_ratio IS NOT NULL
            THEN demand_supply_ratio * pow(price / 55, -2) END AS demand FROM b)
SELECT vehicle_id, date, 30 - demand AS slack,
       CASE WHEN demand IS NOT NULL THEN (30 - demand >= 0 AND price >= 0) END AS feasible
FROM d
"""

REPRICE_BOOKING_HISTORY_SQL = _B + f"""
SELECT vehicle_id, date, category, price AS listed_price, {_RECOMMENDED_30} AS recommended_price,
       CASE WHEN demand_supply_ratio IS NULL OR demand_supply_ratio < 0 THEN NULL
            ELSE 55 * sqrt(demand_supply_ratio / 30) <= 150 END AS feasible
FROM b
"""

REPRICED_VS_LISTED_BY_CATEGORY_SQL = f"WITH r AS ({REPRICE_BOOKING_HISTORY_SQL})\n" + """
SELECT category, count(*) AS n_days, avg(listed_price) AS mean_listed,
       avg(recommended_price) AS mean_recommended,
       avg(CASE WHEN listed_price IS NOT NULL AND recommended_price IS NOT NULL
                THEN recommended_price - listed_price END) AS mean_difference,
       avg(CASE WHEN listed_price IS NOT NULL AND recommended_price IS NOT NULL
                THEN CAST(recommended_price > listed_price AS DOUBLE) END) AS share_above
FROM r GROUP BY category
"""

EXPECTED_REVENUE_GAIN_BY_VEHICLE_SQL = f"WITH r0 AS ({REPRICE_BOOKING_HISTORY_SQL}),\n" + """
r AS (SELECT r0.*, b.demand_supply_ratio AS d FROM r0
      JOIN (SELECT DISTINCT vehicle_id, CAST(date AS DATE) AS date, demand_supply_ratio FROM booking_history) b
      USING (vehicle_id, date)
      WHERE b.demand_supply_ratio IS NOT NULL AND listed_price IS NOT NULL
        AND recommended_price IS NOT NULL AND listed_price > 0)
SELECT vehicle_id, count(*) AS n_periods,
       sum(listed_price * d * pow(listed_price / 55, -2)) AS listed_revenue,
       sum(recommended_price * d * pow(recommended_price / 55, -2)) AS recommended_revenue,
       sum(recommended_price * d * pow(recommended_price / 55, -2))
         - sum(listed_price * d * pow(listed_price / 55, -2)) AS gain,
       avg(CAST(d * pow(listed_price / 55, -2) <= 30 AS DOUBLE)) AS share_feasible_listed
FROM r GROUP BY vehicle_id
"""

WEEKLY_REVENUE_AT_RECOMMENDED_PRICE_SQL = _B + f""",
wk AS (SELECT *, {_RECOMMENDED_30} AS recommended_price,
              CAST(date + ((7 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end FROM b),
cal AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE)
        AS week_end FROM wk)
SELECT cal.week_end, count(wk.week_end) AS n_booked, coalesce(sum(wk.host_revenue), 0) AS actual_revenue,
       coalesce(sum(wk.recommended_price), 0) AS repriced_revenue
FROM cal LEFT JOIN (SELECT * FROM wk WHERE is_booked = 1) wk USING (week_end) GROUP BY cal.week_end
"""

_REQUESTS = r"""
WITH r AS (SELECT DISTINCT request_id, body FROM price_requests),
p AS (SELECT request_id, body, CASE WHEN json_valid(body)
             THEN json_type(body) = 'OBJECT' AND regexp_matches(body, '}\s*$') ELSE false END AS is_object FROM r),
f AS (SELECT request_id, body, is_object,
             CASE WHEN is_object THEN json_extract_string(body, '$.date') END AS d,
             CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.tmv') AS DOUBLE) END AS tmv,
             CASE WHEN is_object THEN json_extract_string(body, '$.category_grouped') END AS category_grouped,
             CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.demand_supply_ratio') AS DOUBLE) END AS demand,
             CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.supply') AS DOUBLE) END AS supply,
             CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.price') AS DOUBLE) END AS listed
      FROM p),
g AS (SELECT *, CASE WHEN regexp_matches(d, '^\d{4}-\d{1,2}-\d{1,2}$')
                     THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS rental_date FROM f),
v AS (SELECT *, is_object AND rental_date IS NOT NULL AND demand IS NOT NULL AND supply IS NOT NULL
                AND demand >= 0 AND supply >= 0 AS valid FROM g),
q AS (SELECT *,
        CASE WHEN NOT valid THEN NULL WHEN demand = 0 THEN 10.0 WHEN supply = 0 THEN 150.0
             ELSE round_even(round_even(least(greatest(55 * sqrt(demand / supply), 10), 150), 9), 0) END AS price,
        CASE WHEN NOT valid THEN NULL WHEN demand = 0 THEN true WHEN supply = 0 THEN false
             ELSE 55 * sqrt(demand / supply) <= 150 END AS feasible,
        CASE WHEN NOT is_object THEN 'bad_json' WHEN rental_date IS NULL THEN 'bad_date'
             WHEN demand IS NULL OR supply IS NULL THEN 'missing_input'
             WHEN demand < 0 OR supply < 0 THEN 'negative_input' END AS reason
      FROM v)
"""

PRICE_REQUEST_BATCH_SQL = _REQUESTS + "SELECT request_id, valid, price, feasible FROM q"

BAD_PRICE_REQUESTS_SQL = _REQUESTS + "SELECT request_id, reason, body FROM q WHERE NOT valid"

REQUEST_FEATURES_SQL = _REQUESTS + """
SELECT request_id, CAST(day(rental_date) AS INTEGER) AS day, CAST(weekofyear(rental_date) AS INTEGER) AS week,
       CAST(month(rental_date) AS INTEGER) AS month, tmv, category_grouped, demand, supply FROM q
"""

PRICED_REQUEST_FEATURES_SQL = _REQUESTS + """
SELECT request_id, CAST(day(rental_date) AS INTEGER) AS day, CAST(weekofyear(rental_date) AS INTEGER) AS week,
       CAST(month(rental_date) AS INTEGER) AS month, tmv, category_grouped, demand, supply, listed AS price
FROM q WHERE listed IS NOT NULL
"""

RECOMMENDED_PRICE_SUMMARY_BY_CATEGORY_SQL = _REQUESTS + """
SELECT lower(trim(category_grouped)) AS category, count(*) AS n_requests,
       count(*) FILTER (WHERE NOT feasible) AS n_infeasible, avg(price) AS mean_price, min(price) AS min_price,
       quantile_cont(price, 0.5) AS median_price, max(price) AS max_price
FROM q WHERE valid GROUP BY 1
"""
