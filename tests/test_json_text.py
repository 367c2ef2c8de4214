"""Only single JSON objects and real dates are accepted, and bare values stay as written."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.dates import flexible_date
from tollgate.functions.jsontext import mark_bare_values, number, parse_object, written_value
from tollgate.plans import pricing, transactions
from tollgate.sources import feed, requests
from tollgate.streaming import ingest

# Lines made up for these tests.
NO_OBJECTS = ['{"accountNumber":"7"}] x', '{"accountNumber":"7"}]', '{"accountNumber":"7"},', '{"accountNumber":"7"} {"a":1}',
              '{"accountNumber":"7"},{"a":1}', '{"accountNumber":"7"}}', "{'accountNumber':7}", '{"accountNumber":07}', "[7]", "null", "7", "", " "]
OBJECTS = ['{"accountNumber":"7"}', ' {"accountNumber" : 7 } ', '{"accountNumber":"7","merchantName":"}] x"}', "{}"]


def test_text_behind_the_object_is_quarantined_by_every_feed_job(spark, tmp_path):
    lines = spark.createDataFrame(list(enumerate(OBJECTS + NO_OBJECTS)), "line_id long, value string")
    assert {r.line_id for r in feed.parse_lines(lines).collect()} == set(range(len(OBJECTS)))
    assert feed.bad_lines(lines).count() == len(NO_OBJECTS)
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "part.jsonl").write_text("\n".join(OBJECTS + NO_OBJECTS) + "\n")
    typed = transactions.import_transaction_files(spark, str(tmp_path / "feed"), str(tmp_path / "imported"))
    assert typed.count() == len(OBJECTS)
    lines.write.parquet(str(tmp_path / "landing"))
    paths = ingest.StreamPaths(*[str(tmp_path / name) for name in ("landing", "typed", "checkpoint", "quarantine")])
    ingest.run_until_caught_up(ingest.start_transaction_feed_stream(spark, paths))
    assert {r.line_id for r in spark.read.parquet(paths.output).collect()} == set(range(len(OBJECTS)))
    assert spark.read.parquet(paths.quarantine).count() == len(NO_OBJECTS)


def test_price_requests_need_one_object_with_a_real_date(spark):
    body = '{"date":"%s","demand_supply_ratio":2.0,"supply":5}'
    bodies = [(body % "2018-12-5", True), (body % "2018-12-05", True), (body % "2018-12-05" + "] x", False), (body % "2018-2-30", False)]
    bodies += [(body % day, False) for day in ("+12018-1-1", "-2018-1-1", "2018-012-5", "18-12-5", "2018-12-5 ")]
    raw = spark.createDataFrame([(i, None, b) for i, (b, _) in enumerate(bodies)], requests.RAW_REQUEST_SCHEMA)
    parsed = {r.request_id: r.is_object and r.rental_date is not None for r in requests.parse_requests(raw).collect()}
    assert parsed == {i: sound for i, (_, sound) in enumerate(bodies)}


@pytest.mark.parametrize("text, value", [("1.5", 1.5), ("-3", -3.0), ("1e5", 1e5), ("12d", None), ("1.5F", None), ("0x1p3", None), ("", None)])
def test_number(spark, text, value):
    assert spark.range(1).select(number(F.lit(text))).first()[0] == value


def test_bare_values_stay_as_written(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abcd"])
    cases = [('{"a":1.50,"b" : true ,"c":-0.10,"d":1E5}', ("1.50", "True", "-0.10", "1E5")),
             ('{"a":": true, x","b":":5,","c":"\\"b\\": 1, x","d":false}', (": true, x", ":5,", '"b": 1, x', "False")),
             ('{"a":"true","b":"","c":"05","d":null}', ("true", None, "05", None)),
             ('{"a":{"b":1.0,"x":"y"},"b":[1.0],"c":"x\\\\","d":7.0}', ('{"b":1.0,"x":"y"}', "[1.0]", "x\\", "7.0"))]
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    parsed = rows.select("i", parse_object(mark_bare_values(F.col("t")), schema).alias("p"))
    found = {r[0]: tuple(r[1:]) for r in parsed.select("i", *[written_value(F.col("p")[c]) for c in "abcd"]).collect()}
    assert found == {i: values for i, (_, values) in enumerate(cases)}
    assert all(json.loads(t) for t, _ in cases)
