"""The closed-form pricing rule: golden prices, a brute-force grid and monotonicity."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tollgate.functions import pricing as P

GOLDEN = [
    (4.70207, 30.0, 22.0, True),
    (4.70207, 10.0, 38.0, True),
    (35.0, 20.0, 73.0, True),
    (0.5, 30.0, 10.0, True),
    (100.0, 10.0, 150.0, False),
    (1.0, 4.0, 28.0, True),
    (9.0, 4.0, 82.0, True),
    (0.0, 0.0, 10.0, True),
    (3.0, 0.0, 150.0, False),
]


def _price(spark, rows):
    df = spark.createDataFrame(rows, "demand double, supply double")
    price, feasible = P.recommended_price(F.col("demand"), F.col("supply"))
    raw, _ = P.optimal_price(F.col("demand"), F.col("supply"))
    return df.select("demand", "supply", price.alias("price"), feasible.alias("feasible"),
                     raw.alias("raw")).collect()


def test_golden_prices(spark):
    out = _price(spark, [(d, s) for d, s, _, _ in GOLDEN])
    for row, (_, _, price, feasible) in zip(out, GOLDEN):
        assert row["price"] == price
        assert row["feasible"] == feasible


def test_invalid_inputs_give_null(spark):
    out = _price(spark, [(None, 30.0), (4.0, None), (-1.0, 30.0), (4.0, -2.0)])
    assert all(r["price"] is None and r["feasible"] is None for r in out)


def _grid_best(d, s):
    best, best_rev = None, -1.0
    for i in range(0, 140001):
        p = 10 + i / 1000.0
        q = d * (p / 55.0) ** -2
        if q <= s + 1e-12:
            rev = p * q
            if rev > best_rev + 1e-12:
                best, best_rev = p, rev
    return best


@settings(max_examples=15, deadline=None)
@given(st.floats(0.05, 6.0), st.floats(1.0, 60.0))
def test_matches_grid_search_when_feasible(spark, d, s):
    row = _price(spark, [(d, s)])[0]
    if not row["feasible"]:
        return
    assert row["raw"] == pytest.approx(_grid_best(d, s), abs=2e-3)


def test_price_rises_with_demand_and_falls_with_supply(spark):
    demands = [0.1 * i for i in range(1, 60)]
    by_demand = [r["raw"] for r in _price(spark, [(d, 30.0) for d in demands])]
    assert by_demand == sorted(by_demand)
    supplies = [float(s) for s in range(1, 60)]
    by_supply = [r["raw"] for r in _price(spark, [(5.0, s) for s in supplies])]
    assert by_supply == sorted(by_supply, reverse=True)


def test_pricing_is_a_projection_without_exchange_or_python(spark):
    df = spark.range(10).select(F.col("id").cast("double").alias("d"))
    price, _ = P.recommended_price(F.col("d"), F.lit(30.0))
    plan = df.select(price)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_elastic_demand_nulls(spark):
    df = spark.createDataFrame([(2.0, 55.0), (2.0, 0.0), (None, 10.0), (2.0, None)], "d double, p double")
    out = [r[0] for r in df.select(P.elastic_demand(F.col("d"), F.col("p"))).collect()]
    assert out[0] == pytest.approx(2.0) and out[1:] == [None, None, None]


def _grid_choice(d, s, e):
    prices = [10 + i / 50 for i in range(7001)]
    q = {p: d * (p / 55.0) ** e for p in prices}
    within = [p for p in prices if q[p] <= s * (1 + 1e-12)]
    if not within:
        least = min(q.values())
        return max(p for p in prices if q[p] <= least * (1 + 1e-12)), False
    most = max(p * q[p] for p in within)
    return min(p for p in within if p * q[p] >= most * (1 - 1e-12)), True


def test_any_elasticity_matches_a_grid_search(spark):
    rows = [(d, s, e) for d in (0.0, 0.4, 3.0, 28.0, 90.0) for s in (0.0, 2.0, 30.0) for e in (-3.0, -2.0, -1.0, -0.4, 0.0, 0.7, 2.0)]
    df = spark.createDataFrame([*rows, (1.0, 30.0, None)], "d double, s double, e double")
    price, feasible = P.optimal_price(F.col("d"), F.col("s"), F.col("e"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in df.select("d", "s", "e", price, feasible).collect()}
    assert found.pop((1.0, 30.0, None)) == (None, None)
    for row in rows:
        price, feasible = _grid_choice(*row)
        assert found[row][1] == feasible, row
        assert found[row][0] == pytest.approx(price, abs=0.021), row
