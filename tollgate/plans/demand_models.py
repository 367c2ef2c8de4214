"""Demand models fitted on the booking history: price elasticity and booking probability."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.pricing import (
    DEFAULT_ELASTICITY, DEFAULT_NOMINAL_PRICE, PRICE_LOWER, PRICE_UPPER, recommended_price)
from tollgate.operators import sampling
from tollgate.plans.bookings import load_bookings
from tollgate.plans.pricing import ASSUMED_SUPPLY
from tollgate.session import materialize, new_output_dir
from tollgate.sources.tables import write_table


def _positive(c: str) -> Column:
    return (F.col(c) > 0) & (F.col(c) < float("inf"))


def fit_elasticity(bookings: DataFrame, nominal_price: float = DEFAULT_NOMINAL_PRICE, max_steps: int = 200) -> DataFrame:
    """Elasticity and scale of ``scale * ratio * (price / nominal) ** elasticity`` per category.

    Both are the Poisson maximum-likelihood values for the booked days; they are null where
    no finite values exist.  The days are summed per category and price once.  Each Newton
    step then sums that small table on the executors, and one row per category returns.  A
    step that leaves the interval known to hold the answer is replaced by its middle.
    """
    spark = bookings.sparkSession
    price = F.when(_positive("price") & _positive("demand_supply_ratio"), F.col("price"))
    curve = materialize(
        bookings.groupBy("category", price.alias("price")).agg(
            F.count("price").alias("n_days"), F.count_if(F.col("is_booked") == 1).alias("n_booked"),
            F.sum("demand_supply_ratio").alias("demand"))
        .withColumn("x", F.log(F.col("price") / nominal_price)), "price_curve")
    used = curve.where("price IS NOT NULL")
    booked = F.when(F.col("n_booked") > 0, F.col("x"))
    ends = (used.groupBy("category").agg(
        (F.sum(F.col("x") * F.col("n_booked")) / F.sum("n_booked").cast("double")).alias("mean"),
        F.min("x").alias("lowest"), F.max("x").alias("highest"), F.min(booked).alias("first"), F.max(booked).alias("last"))
        .where("last > lowest AND first < highest").collect())
    state = {r["category"]: (r["mean"], 0.0, float("-inf"), float("inf")) for r in ends}

    def estimates() -> DataFrame:
        return spark.createDataFrame([(c, mean, e) for c, (mean, e, _, _) in state.items()],
                                     "category string, mean double, elasticity double")

    waiting = set(state)
    for _ in range(max_steps):
        if not waiting:
            break
        offset = F.col("x") - F.col("mean")
        weight = F.col("demand") * F.exp(F.col("elasticity") * offset)
        sums = used.join(estimates(), "category").groupBy("category").agg(
            F.sum(weight).alias("s0"), F.sum(weight * offset).alias("s1"), F.sum(weight * offset * offset).alias("s2"))
        for r in sums.collect():
            mean, now, low, high = state[r["category"]]
            slope = r["s1"] / r["s0"]
            low, high = (low, now) if slope > 0 else (now, high)
            after = now - slope / (r["s2"] / r["s0"] - slope ** 2)
            if not low <= after <= high:
                after = (low + high) / 2 if abs(low + high) < float("inf") else now + (8.0 if slope < 0 else -8.0)
            if abs(after - now) <= 1e-11 * (1 + abs(now)):
                waiting.discard(r["category"])
            state[r["category"]] = (mean, after, low, high)
    modelled = F.sum(F.col("demand") * F.exp(F.col("elasticity") * F.col("x")))
    n_days, n_booked = (F.sum(F.when(F.col("price").isNotNull(), F.col(c)).otherwise(0)) for c in ("n_days", "n_booked"))
    return (curve.join(estimates(), "category", "left").groupBy("category")
            .agg(n_days.alias("n_days"), n_booked.alias("n_booked"), F.max("elasticity").alias("elasticity"),
                 (n_booked / modelled).alias("scale")))


def reprice_at_fitted_elasticity(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                 supply: float = ASSUMED_SUPPLY) -> DataFrame:
    """Reprice every vehicle-day at the elasticity fitted for its category; writes and returns the table.

    A category without a fitted elasticity is priced at the default one.  Days without a finite
    demand ratio of at least 0 get no price.
    """
    bookings = load_bookings(spark, data_dir, ["category", "price", "demand_supply_ratio", "is_booked"])
    fitted = materialize(fit_elasticity(bookings).select("category", "elasticity"), "elasticity")
    demand = F.when(F.col("demand_supply_ratio") < float("inf"), F.col("demand_supply_ratio"))
    price, feasible = recommended_price(demand, F.lit(supply), elasticity=F.col("elasticity"))
    path = output_dir or new_output_dir(spark, "repriced_at_fitted_elasticity")
    write_table(bookings.join(fitted, "category", "left").fillna(DEFAULT_ELASTICITY, ["elasticity"]).select(
        "vehicle_id", "date", "category", "elasticity", F.col("price").alias("listed_price"),
        price.alias("recommended_price"), feasible.alias("feasible")), path)
    return spark.read.parquet(path)


def booking_price_elasticity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price elasticity of demand per vehicle category, from listed prices and bookings."""
    return fit_elasticity(load_bookings(spark, data_dir, ["category", "price", "demand_supply_ratio", "is_booked"]))


# ---------------------------------------------------------------------------
# Booking probability

_NUMBERS = ["log_tmv", "log_ratio", "month_day", "log_price", "log_price_squared"]
_CATEGORIES = ["category", "month", "week"]


def _price_terms(price: Column) -> tuple[Column, Column]:
    x = F.log(F.greatest(price, F.lit(0.01)) / DEFAULT_NOMINAL_PRICE)
    return x, x * x


def _booking_features(days: DataFrame) -> DataFrame:
    log = lambda c: F.when(F.col(c) > 0, F.log(c))
    x, squared = _price_terms(F.col("price"))
    return days.select(
        "*", log("tmv").alias("log_tmv"), log("demand_supply_ratio").alias("log_ratio"),
        F.dayofmonth("date").cast("double").alias("month_day"), F.month("date").cast("string").alias("month"),
        F.weekofyear("date").cast("string").alias("week"), x.alias("log_price"), squared.alias("log_price_squared"))


def _booking_pipeline() -> Pipeline:
    """Nulls become the training mean, and unseen categories have no indicator."""
    index, one_hot = [f"{c}_index" for c in _CATEGORIES], [f"{c}_one_hot" for c in _CATEGORIES]
    filled = [f"{c}_filled" for c in _NUMBERS]
    return Pipeline(stages=[
        Imputer(inputCols=_NUMBERS, outputCols=filled),
        StringIndexer(inputCols=_CATEGORIES, outputCols=index, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=index, outputCols=one_hot),
        VectorAssembler(inputCols=[*one_hot, *filled], outputCol="features"),
        LogisticRegression(labelCol="is_booked", regParam=1e-4)])


def booking_probability_pricing(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Probability of a booking at the listed price, and the whole price with the highest expected revenue.

    A logistic model is fitted on the training days.  Price enters it through two terms
    only, so each day's other terms are summed once and all prices are tried in a column
    expression.  Writes ``<output>/model`` (features and model) and ``<output>/priced``.
    """
    base = output_dir or new_output_dir(spark, "booking_probability")
    days = load_bookings(spark, data_dir).where(F.col("price").isNotNull())
    days = materialize(_booking_features(days.withColumn("split", sampling.split_label(F.struct("vehicle_id", "date")))), "booking_days")
    model = _booking_pipeline().fit(days.where("split = 'train' AND is_booked IS NOT NULL"))
    model.write().save(f"{base}/model")
    linear, squared = (float(w) for w in model.stages[-1].coefficients.toArray()[-2:])
    scored = model.transform(days).withColumn("margin", vector_to_array("rawPrediction")[1])
    rest = F.col("margin") - linear * F.col("log_price") - squared * F.col("log_price_squared")

    def probability(price: Column) -> Column:
        x, xx = _price_terms(price)
        return 1 / (1 + F.exp(-(F.col("rest") + linear * x + squared * xx)))

    prices = F.sequence(F.lit(int(PRICE_LOWER)), F.lit(int(PRICE_UPPER)))
    tried = F.transform(prices, lambda p: F.struct(
        (p.cast("double") * probability(p.cast("double"))).alias("revenue"), (-p).alias("lowest_first")))
    priced = (scored.withColumn("rest", rest).withColumn("prob", probability(F.col("price")))
              .withColumn("best", F.array_max(tried)))
    write_table(priced.select(
        "vehicle_id", "date", "split", "is_booked", "prob", (F.col("price") * F.col("prob")).alias("expected_revenue"),
        (-F.col("best.lowest_first")).cast("double").alias("best_price"), F.col("best.revenue").alias("best_revenue")),
        f"{base}/priced")
    return spark.read.parquet(f"{base}/priced")
