"""Price request parsing, validation reasons and request features.

The request bodies below are made up for the test, including broken ones.
"""

from __future__ import annotations

import datetime as dt
import json

from tollgate.plans.pricing import priced_requests_of
from tollgate.sources import requests as R


def _req(i, **fields):
    return (i, dt.datetime(2018, 11, 1), json.dumps(fields))


ROWS = [
    _req(1, date="2018-12-31", tmv=100.0, category_grouped=" SUV", demand_supply_ratio=4.70207, supply=30),
    _req(2, date="2018-12-5", demand_supply_ratio=1, supply=4, price=50.0),
    _req(3, date="2018-02-30", demand_supply_ratio=1, supply=4),
    _req(4, date="2018-12-05", supply=4),
    _req(5, date="2018-12-05", demand_supply_ratio=-1, supply=4),
    (6, dt.datetime(2018, 11, 1), '{"date": "2018-12-05", "demand_supply_ratio": 1'),
    (7, dt.datetime(2018, 11, 1), "[1, 2]"),
    _req(8, date="2018-12-05", demand_supply_ratio="2.25", supply=1, price=None),
]


def _parsed(spark):
    return R.parse_requests(spark.createDataFrame(ROWS, R.RAW_REQUEST_SCHEMA).select("request_id", "body"))


def test_features_of_requests(spark):
    feats = {r["request_id"]: r for r in R.request_feature_columns(_parsed(spark), extra=["price"]).collect()}
    assert (feats[1]["day"], feats[1]["week"], feats[1]["month"]) == (31, 1, 12)
    assert feats[1]["category_grouped"] == " SUV" and feats[1]["supply"] == 30.0
    assert (feats[2]["day"], feats[2]["month"], feats[2]["price"]) == (5, 12, 50.0)
    assert feats[3]["day"] is None and feats[8]["price"] is None and feats[8]["demand"] == 2.25


def test_validity_and_reasons(spark):
    out = {r["request_id"]: r for r in priced_requests_of(_parsed(spark)).collect()}
    assert out[1]["valid"] and out[1]["price"] == 22.0 and out[1]["feasible"]
    assert out[2]["valid"] and out[2]["price"] == 28.0
    assert out[8]["valid"] and out[8]["price"] == 82.0
    reasons = {k: v["reason"] for k, v in out.items() if not v["valid"]}
    assert reasons == {3: "bad_date", 4: "missing_input", 5: "negative_input", 6: "bad_json", 7: "bad_json"}
    assert all(out[k]["price"] is None and out[k]["feasible"] is None for k in reasons)
