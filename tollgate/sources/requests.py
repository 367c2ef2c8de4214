"""Price request payloads.

A payload is a JSON object with ``date``, ``tmv``, ``category_grouped``,
``demand_supply_ratio``, ``supply`` and optionally ``price``.  Bodies are parsed with a
declared schema (every field read as text, then cast with ``try_cast`` so a value of the
wrong type becomes null instead of failing the job).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.dates import flexible_date
from tollgate.functions.jsontext import number, parse_object

# Fields of a price request payload, in the order clients send them.
REQUEST_FIELDS = ("date", "tmv", "category_grouped", "demand_supply_ratio", "supply", "price")

REQUEST_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in REQUEST_FIELDS])

# Schema of the raw request table / landing files.
RAW_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def parse_requests(raw: DataFrame) -> DataFrame:
    """Typed request fields next to ``request_id`` and ``body``.

    Adds ``is_object`` (body is a JSON object), ``rental_date`` (null unless a real
    year-month-day), ``tmv``, ``category_grouped``, ``demand``, ``supply`` and ``price``.
    """
    parsed = raw.select("request_id", "body", parse_object(F.col("body"), REQUEST_SCHEMA).alias("_p"))
    staged = parsed.select("request_id", "body", F.col("_p").isNotNull().alias("is_object"), "_p")

    def field(name: str) -> Column:
        return F.when(F.col("is_object"), F.col("_p")[name])

    return staged.select(
        "request_id", "body", "is_object",
        flexible_date(field("date")).alias("rental_date"),
        number(field("tmv")).alias("tmv"),
        field("category_grouped").alias("category_grouped"),
        number(field("demand_supply_ratio")).alias("demand"),
        number(field("supply")).alias("supply"),
        number(field("price")).alias("price"),
    )


def request_feature_columns(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Model features of each request: day, ISO week and month of the rental date."""
    d = F.col("rental_date")
    return parsed.select(
        "request_id", F.dayofmonth(d).alias("day"), F.weekofyear(d).alias("week"), F.month(d).alias("month"),
        "tmv", "category_grouped", "demand", "supply", *(extra or []))
