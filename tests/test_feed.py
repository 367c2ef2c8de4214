"""Parsing the JSON-lines feed, quarantine, field inventory and CSV conversion.

The lines below are made up for the test, including deliberately broken ones.
"""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from tollgate.plans import transactions
from tollgate.sources import feed


def _record(**over):
    rec = {name: "" for name, _ in feed.FEED_FIELDS}
    rec.update(accountNumber="0012", customerId="0012", creditLimit=5000, availableMoney=-12.5,
               transactionDateTime="2021-03-03T23:59:59", transactionAmount=0, merchantName="Zwölf, \"Markt\" #12",
               acqCountry="US", merchantCountryCode="", posEntryMode="05", posConditionCode="01",
               merchantCategoryCode="food/drink", cardCVV="231", enteredCVV="0231", cardLast4Digits="44",
               transactionType="PURCHASE", currentBalance=0.0, cardPresent=True,
               expirationDateKeyInMatch=False, isFraud=False)
    rec.update(over)
    return json.dumps(rec)


LINES = [
    (1, _record()),
    (2, _record(isFraud=True, walletType="device")),
    (3, ""),
    (4, "   "),
    (5, _record()[:80]),
    (6, "[1, 2, 3]"),
    (7, _record(creditLimit="lots", cardPresent="yes")),
    (8, _record()),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id long, value string")


def test_parse_types_and_quarantine(spark):
    typed = feed.parse_lines(_lines(spark))
    assert typed.schema == feed.typed_schema()
    rows = {r["line_id"]: r for r in typed.collect()}
    assert sorted(rows) == [1, 2, 7, 8]
    r = rows[1]
    assert r["accountNumber"] == 12 and r["posEntryMode"] == 5.0 and r["merchantCountryCode"] is None
    assert r["echoBuffer"] is None and r["cardPresent"] is True and r["transactionDateTime"].hour == 23
    assert rows[7]["creditLimit"] is None and rows[7]["cardPresent"] is None
    bad = {r["line_id"]: r["reason"] for r in feed.bad_lines(_lines(spark)).collect()}
    assert bad == {3: "empty", 4: "empty", 5: "malformed", 6: "malformed"}


def test_cleaning_order(spark):
    typed = feed.parse_lines(_lines(spark))
    cleaned = {r["line_id"]: r for r in transactions.clean(typed).collect()}
    r = cleaned[1]
    assert r["transactionAmount"] == 0.01 and r["currentBalance"] == 0.01
    assert r["merchantCountryCode"] == "None" and r["country_match"] is False
    assert r["cvv_match"] is True and r["posEntryMode"] == "5.0" and r["hour"] == "23" and r["day"] == "2"
    assert r["credit_share"] == -12.5 / 5000
    assert "accountNumber" not in transactions.clean(typed).columns


def test_field_inventory(spark):
    inv = {r["field"]: (r["n_lines"], r["share"]) for r in feed.field_inventory(_lines(spark)).collect()}
    assert inv["walletType"] == (1, 0.25) and inv["isFraud"] == (4, 1.0) and len(inv) == 30


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tollgate-csv-")
    fields, written, skipped = transactions.lines_to_csv(_lines(spark), f"{folder}/out")
    assert skipped == 4 and written == 4 and fields == sorted(fields) and "walletType" in fields
    back = (spark.read.option("header", True).option("escape", '"').csv(f"{folder}/out"))
    assert back.columns == fields
    rows = {r["cardCVV"]: r for r in back.collect() if r["cardCVV"] == "231"}
    r = rows["231"]
    assert r["merchantName"] == 'Zwölf, "Markt" #12' and r["cardPresent"] == "True"
    assert r["accountNumber"] == "0012" and r["posEntryMode"] == "05" and r["echoBuffer"] is None
    assert back.where(F.col("walletType") == "device").count() == 1


def test_file_sources(spark):
    from tollgate.sources.files import scan_csv, scan_json_lines
    from pyspark.sql import types as T
    folder = tempfile.mkdtemp(prefix="tollgate-files-")
    spark.createDataFrame([('{"a": 1, "b": "x"}',), ('{"a": 2',)], "value string").coalesce(1).write.text(f"{folder}/j")
    rows = scan_json_lines(spark, f"{folder}/j", T.StructType([T.StructField("a", T.LongType()),
                                                               T.StructField("b", T.StringType())])).collect()
    good = [r for r in rows if r["_corrupt_record"] is None]
    assert [(r["a"], r["b"]) for r in good] == [(1, "x")] and len(rows) == 2
    spark.createDataFrame([("1", 'say "hi", ok'), ("2", None)], "k string, t string").coalesce(1) \
        .write.option("header", True).option("escape", '"').csv(f"{folder}/c")
    back = {r["k"]: r["t"] for r in scan_csv(spark, f"{folder}/c").collect()}
    assert back == {1: 'say "hi", ok', 2: None}
