"""Fitted demand: elasticity against its likelihood equations, booking probability on held-out days."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tollgate.plans import demand_models
from tollgate.plans.bookings import load_bookings

DAYS = "category string, price double, demand_supply_ratio double, is_booked int"


def test_elasticity_solves_both_equations(spark, sf001):
    fitted = demand_models.booking_price_elasticity_fit(spark, sf001)
    days = load_bookings(spark, sf001, ["category", "price", "demand_supply_ratio", "is_booked"]).where(
        "price > 0 AND demand_supply_ratio > 0")
    m = F.col("scale") * F.col("demand_supply_ratio") * F.pow(F.col("price") / 55, "elasticity")
    sums = days.join(fitted, "category").groupBy("category").agg(
        F.sum(m).alias("m"), F.sum("is_booked").alias("b"), F.sum(m * F.log("price")).alias("mx"),
        F.sum(F.col("is_booked") * F.log("price")).alias("bx")).collect()
    assert sums
    for r in sums:
        assert r.m == pytest.approx(r.b, rel=1e-8) and r.mx == pytest.approx(r.bx, rel=1e-8)


def test_elasticity_of_odd_categories(spark):
    rows = [("none booked", 50.0, 1.0, 0), ("none booked", 60.0, 1.0, 0),
            ("all at the lowest", 50.0, 1.0, 1), ("all at the lowest", 60.0, 1.0, 0),
            ("all at the highest", 50.0, 1.0, 0), ("all at the highest", 60.0, 1.0, 1),
            ("one price", 50.0, 1.0, 1), ("unusable", None, 1.0, 1), ("unusable", 50.0, float("nan"), 1), ("unusable", 50.0, 0.0, 1),
            ("steep", 10.0, 1.0, 1), ("steep", 10.0, 1.0, 1), ("steep", 20.0, 8.0, 1)]
    found = {r.category: r for r in demand_models.fit_elasticity(spark.createDataFrame(rows, DAYS)).collect()}
    assert {c for c, r in found.items() if r.elasticity is None and r.scale is None} == set(found) - {"steep"}
    assert (found["unusable"].n_days, found["unusable"].n_booked, found["one price"].n_booked) == (0, 0, 1)
    assert found["steep"].elasticity == pytest.approx(-3.0)  # at twice the price, an eighth of the bookings per demand
    assert demand_models.fit_elasticity(spark.createDataFrame([], DAYS)).count() == 0


def test_repricing_at_the_fitted_elasticity(spark, sf001):
    repriced = demand_models.reprice_at_fitted_elasticity(spark, sf001)
    assert repriced.count() == load_bookings(spark, sf001, ["category"]).count()
    fitted = {r.category: r.elasticity for r in demand_models.booking_price_elasticity_fit(spark, sf001).collect()}
    rows = repriced.join(load_bookings(spark, sf001, ["demand_supply_ratio"]), ["vehicle_id", "date"]).collect()
    prices = np.linspace(10, 150, 14001)
    for r in rows[::97]:
        assert r.elasticity == pytest.approx(fitted[r.category] if fitted[r.category] is not None else -2.0)
        demand = r.demand_supply_ratio
        if demand is None or not 0 <= demand < np.inf:
            assert r.recommended_price is None and r.feasible is None
            continue
        sold = demand * (prices / 55) ** r.elasticity
        revenue = np.where(sold <= 30, prices * sold, -1)
        assert r.feasible == (revenue.max() >= 0)
        if r.feasible and demand:
            assert abs(r.recommended_price - prices[revenue.argmax()]) <= 0.52
