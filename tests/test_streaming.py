"""Streaming ingest: the final tables equal the batch jobs, also across a restart."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from tollgate.plans.pricing import priced_requests_of
from tollgate.sources import feed
from tollgate.sources import requests as R
from tollgate.streaming.ingest import (StreamPaths, run_until_caught_up, start_price_request_stream,
                                       start_transaction_feed_stream)


def _body(d, s, date="2018-12-05"):
    return json.dumps({"date": date, "tmv": 100.0, "category_grouped": "suv", "demand_supply_ratio": d, "supply": s})


# Made-up requests: copies, a late retry, a bad date, a cut-off body.
BATCHES = [
    [(1, dt.datetime(2018, 11, 1, 1), _body(4.70207, 30)), (2, dt.datetime(2018, 11, 1, 2), _body(9, 4)),
     (2, dt.datetime(2018, 11, 1, 2), _body(9, 4))],
    [(3, dt.datetime(2018, 11, 1, 0), _body(1, 4, "2018-13-01")), (1, dt.datetime(2018, 11, 2), _body(4.70207, 30)),
     (4, dt.datetime(2018, 11, 1, 3), _body(1, 4)[:30])],
    [(5, dt.datetime(2018, 11, 3), _body(0, 0)), (2, dt.datetime(2018, 11, 4), _body(9, 4))],
]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, R.RAW_REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_price_request_stream_restart_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="tollgate-stream-")
    paths = StreamPaths(f"{work}/in", f"{work}/out", f"{work}/ckpt")
    _land(spark, BATCHES[0], paths.source)
    _land(spark, BATCHES[1], paths.source)
    run_until_caught_up(start_price_request_stream(spark, paths))
    _land(spark, BATCHES[2], paths.source)
    run_until_caught_up(start_price_request_stream(spark, paths))
    out = spark.read.parquet(paths.output)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], R.RAW_REQUEST_SCHEMA)
    batch = priced_requests_of(R.parse_requests(everything.select("request_id", "body").distinct())).select(
        "request_id", "valid", "price", "feasible")
    assert out.count() == 5
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
    prices = {r["request_id"]: (r["valid"], r["price"]) for r in out.collect()}
    assert prices[1] == (True, 22.0) and prices[2] == (True, 82.0) and prices[5] == (True, 10.0)
    assert prices[3] == (False, None) and prices[4] == (False, None)


def test_feed_stream_two_sinks(spark):
    work = tempfile.mkdtemp(prefix="tollgate-feed-")
    paths = StreamPaths(f"{work}/in", f"{work}/out", f"{work}/ckpt", f"{work}/bad")
    # made-up feed lines
    lines = [(1, '{"accountNumber": "7", "isFraud": true}'), (2, "{\"accountNumber\": "), (3, "")]
    for chunk in ([lines[0]], lines[1:]):
        spark.createDataFrame(chunk, feed.RAW_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(paths.source)
        run_until_caught_up(start_transaction_feed_stream(spark, paths))
    typed = spark.read.parquet(paths.output).collect()
    bad = {r["line_id"]: r["reason"] for r in spark.read.parquet(paths.quarantine).collect()}
    assert [(r["line_id"], r["accountNumber"], r["isFraud"]) for r in typed] == [(1, 7, True)]
    assert bad == {2: "malformed", 3: "empty"}
