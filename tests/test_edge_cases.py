"""Inputs at the edge of what the jobs promise: malformed JSON, odd numbers, empty tables, missing scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tollgate.functions.pricing import recommended_price
from tollgate.operators import  profile
from tollgate.plans import transactions
from tollgate.plans.bookings import normalise_category
from tollgate.sources import feed

# Feed lines made up for this test: only the first three are single JSON objects.
LINES = ['{"accountNumber": "1"}', ' {"accountNumber": "2", "note": "} {"} ', "{}",
         '{"accountNumber": "3"} {"accountNumber": "4"}', '{"accountNumber": "5"} x}', "{'accountNumber': '6'}",
         '{"creditLimit": NaN}', '[{"accountNumber": "7"}]', '{"accountNumber": "8"', "", "null", None]


def test_only_single_json_objects_pass(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id long, value string")
    assert sorted(r.line_id for r in feed.parse_lines(lines).collect()) == [0, 1, 2]
    assert sorted(r.line_id for r in feed.bad_lines(lines).collect()) == list(range(3, len(LINES)))
    counted = {r.field: r.n_lines for r in feed.key_counts(lines).collect()}
    assert counted == {None: 3, "accountNumber": 2, "note": 1}


def test_csv_keeps_text_and_numbers_as_written(spark, tmp_path):
    # A feed line made up for this test.
    line = '{"a": "  lead", "b": "   ", "c": 5000.00, "d": 1e3, "e": "x,\\"y\\" ", "f": true, "g": "", "h": -0.50}'
    lines = spark.createDataFrame([(line,)], "value string")
    fields, written, skipped = transactions.lines_to_csv(lines, str(tmp_path / "csv"))
    assert (fields, written, skipped) == (list("abcdefgh"), 1, 0)
    row = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "csv")).collect()[0]
    assert list(row) == ["  lead", "   ", "5000.00", "1e3", 'x,"y" ', "True", None, "-0.50"]


def test_nan_demand_has_no_price(spark):
    price, feasible = recommended_price(F.lit(float("nan")), F.lit(3.0))
    assert list(spark.range(1).select(price, feasible).collect()[0]) == [None, None]


def test_category_loses_all_surrounding_white_space(spark):
    df = spark.createDataFrame([("\tSUV \n",), (" truck ",)], "c string")
    assert [r[0] for r in df.select(normalise_category(F.col("c"))).collect()] == ["suv", "truck"]


def test_describe_of_an_empty_table_has_every_column(spark):
    rows = profile.describe(spark.createDataFrame([], "x double, y double"), ["x", "y"]).collect()
    assert [(r.column_name, r.n, r.mean, r.q50) for r in rows] == [("x", 0, None, None), ("y", 0, None, None)]
