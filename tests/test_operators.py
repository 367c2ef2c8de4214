"""Operators: calendar weeks, profiles, exact and approximate quantiles, ranking."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from tollgate.operators import calendar, profile, quantiles, ranking


def test_weekly_calendar_fills_empty_weeks(spark):
    rows = [(dt.date(2018, 11, 11), 1), (dt.date(2018, 11, 12), 1), (dt.date(2018, 11, 18), 0),
            (dt.date(2018, 12, 3), 1)]
    df = spark.createDataFrame(rows, "date date, v int")
    out = calendar.weekly(df, "date", [F.sum("v").alias("s"), F.avg("v").alias("m")], zero_fill=["s"])
    got = sorted((r["week_end"], r["s"], r["m"]) for r in out.collect())
    assert [g[0] for g in got] == [dt.date(2018, 11, 11), dt.date(2018, 11, 18), dt.date(2018, 11, 25),
                                   dt.date(2018, 12, 2), dt.date(2018, 12, 9)]
    assert [g[1] for g in got] == [1, 1, 0, 0, 1]
    assert [g[2] for g in got] == [1.0, 0.5, None, None, 1.0]


def test_describe_matches_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profile.describe(df, ["x"]).collect()[0]
    assert (r["n"], r["mean"], r["min"], r["max"]) == (4, 4.0, 1.0, 10.0)
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)


def test_describe_single_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0, None)], "x double, y double")
    rows = {r["column_name"]: r for r in profile.describe(df, ["x", "y"]).collect()}
    assert rows["x"]["std"] is None and rows["x"]["q50"] == 5.0
    assert rows["y"]["n"] == 0 and rows["y"]["q50"] is None


@pytest.mark.parametrize("accuracy", [20, 200, 10000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = random.Random(7)
    # skewed values with one hot value holding a third of the rows
    values = [round(rng.lognormvariate(0, 2), 2) for _ in range(6000)] + [3.0] * 3000
    groups = [("a" if i % 3 else "b", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(groups, "g string, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    out = quantiles.exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect()
    assert len(out) == 2 * len(probs)
    for r in out:
        vals = np.array([v for g, v in groups if g == r["g"]])
        assert r["value"] == pytest.approx(float(np.quantile(vals, r["p"])), rel=1e-12, abs=1e-12)


def test_approx_quantiles_rank_error(spark):
    vals = [float(i % 997) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = quantiles.approx_quantiles(df, [], "v", [0.05, 0.5, 0.95]).collect()
    arr = np.sort(np.array(vals))
    for r in out:
        below = np.sum(arr < r["value"])
        at_or_below = np.sum(arr <= r["value"])
        assert below <= (r["p"] + 0.01) * len(arr) and at_or_below >= (r["p"] - 0.01) * len(arr)
        assert r["n"] == len(arr)


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (10.0,)], "x double")
    rows = profile.histogram(df, "x", bins=2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["n_rows"]) for r in rows] == [(0.0, 5.0, 2), (5.0, 10.0, 2)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profile.histogram(const, "x", bins=2).orderBy("bin").collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5 and sum(r["n_rows"] for r in rows) == 2


def test_null_counts_and_all_null_columns(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (None, None, 1.0)], "a int, b string, c double")
    counts = {r["column_name"]: (r["n_null"], r["null_share"]) for r in profile.null_counts(df).collect()}
    assert counts == {"a": (1, 0.5), "b": (2, 1.0), "c": (0, 0.0)}
    assert [r[0] for r in profile.all_null_columns(df).collect()] == ["b"]
    empty = spark.createDataFrame([], "a int")
    assert profile.all_null_columns(empty).count() == 0


def test_global_rank_is_dense_and_ordered(spark):
    rows = [(i, float((i * 37) % 11)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    ranked = ranking.global_rank(df, [F.asc("v"), F.asc("id")]).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 501))
    assert [(r["id"], r["v"]) for r in got] == expected


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "k string, n long")
    out = ranking.top_k(df, 2, [F.desc("n"), F.asc("k")]).collect()
    assert [(r["rank"], r["k"]) for r in out] == [(1, "a"), (2, "b")]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([0.0, 1.5, -2.0]))),
                min_size=1, max_size=120),
       st.integers(10, 10000))
def test_exact_quantiles_property(spark, rows, accuracy):
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    out = quantiles.exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect()
    for r in out:
        vals = np.array([v for g, v in rows if g == r["g"]])
        assert r["value"] == pytest.approx(float(np.quantile(vals, r["p"])), rel=1e-9, abs=1e-9)
