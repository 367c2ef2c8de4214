"""The account transaction feed: one JSON object per text line.

Lines are parsed with a declared schema, never inferred: every field is read as text
(``from_json`` with string fields keeps ``"05"`` and leading zeros intact), ``""``
becomes null, and each field is cast to its declared type with ``try_cast`` so that a
value of the wrong type gives null instead of failing the job.  Lines that are not one
JSON object go to a quarantine table with a reason; the job itself never fails on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.jsontext import number, parse_object

# The 29 fields of a feed record with their declared types, in the feed's key order.
FEED_FIELDS = (
    ("accountNumber", "bigint"),
    ("customerId", "bigint"),
    ("creditLimit", "double"),
    ("availableMoney", "double"),
    ("transactionDateTime", "timestamp_ntz"),
    ("transactionAmount", "double"),
    ("merchantName", "string"),
    ("acqCountry", "string"),
    ("merchantCountryCode", "string"),
    ("posEntryMode", "double"),
    ("posConditionCode", "double"),
    ("merchantCategoryCode", "string"),
    ("currentExpDate", "string"),
    ("accountOpenDate", "string"),
    ("dateOfLastAddressChange", "string"),
    ("cardCVV", "bigint"),
    ("enteredCVV", "bigint"),
    ("cardLast4Digits", "bigint"),
    ("transactionType", "string"),
    ("echoBuffer", "double"),
    ("currentBalance", "double"),
    ("merchantCity", "double"),
    ("merchantState", "double"),
    ("merchantZip", "double"),
    ("cardPresent", "boolean"),
    ("posOnPremises", "double"),
    ("recurringAuthInd", "double"),
    ("expirationDateKeyInMatch", "boolean"),
    ("isFraud", "boolean"),
)

SPARK_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
               "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType()}

TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in FEED_FIELDS])

# Schema of the raw feed table / landing files.
RAW_FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])


def typed_schema() -> T.StructType:
    """Schema of the typed transaction table (``line_id`` plus the 29 fields)."""
    fields = [T.StructField("line_id", T.LongType())]
    fields += [T.StructField(name, SPARK_TYPES[kind]) for name, kind in FEED_FIELDS]
    return T.StructType(fields)


def objects(lines: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ("line_id",),
            want_objects: bool = True) -> DataFrame:
    """Rows of ``keep`` columns plus the parsed struct ``_p``, for object lines only
    (or, with ``want_objects`` false, for the other lines).

    Each line is parsed once and emitted through a generator of zero or one rows, so
    filters on the parsed fields stay above the parse instead of being pushed below it
    with a second copy of the parse.
    """
    parsed = parse_object(F.col("value"), schema)
    row = F.struct(*[F.col(k) for k in keep], parsed.alias("_p"))

    def wanted(r: Column) -> Column:
        return r["_p"].isNotNull() if want_objects else r["_p"].isNull()

    return lines.select(F.inline(F.filter(F.array(row), wanted)))


def typed_from_text(staged: DataFrame, struct_col: str = "_p", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The ``keep`` columns and the text struct cast to the declared types; ``""`` and unreadable values give null.

    Booleans accept only ``true`` and ``false`` (a cast would also read ``yes`` or ``1``).
    """
    cols = [F.col(k) for k in keep]
    for name, kind in FEED_FIELDS:
        text = F.nullif(F.col(struct_col)[name], F.lit(""))
        if kind == "boolean":
            value = F.when(F.lower(text) == "true", F.lit(True)).when(F.lower(text) == "false", F.lit(False))
        else:
            value = number(text) if kind == "double" else text.try_cast(kind)
        cols.append(value.alias(name))
    return staged.select(*cols)


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed transactions from the lines that are JSON objects (repeated lines kept)."""
    return typed_from_text(objects(lines, TEXT_SCHEMA, keep), keep=keep)


def bad_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines that are not one JSON object, with reason ``empty`` or ``malformed``."""
    reason = F.when(F.col("value").rlike(r"^\s*$"), F.lit("empty")).otherwise(F.lit("malformed"))
    others = objects(lines, T.StructType([]), keep=(*keep, "value"), want_objects=False)
    return others.select(*keep, "value", reason.alias("reason"))


def key_counts(lines: DataFrame) -> DataFrame:
    """Lines carrying each top-level key, plus a row with a null key counting object lines.

    Each object line contributes its distinct keys and one null marker; partial
    aggregation keeps the shuffle to one row per key per task even though every line
    carries the same keys.
    """
    keys = F.json_object_keys("value")
    per_line = F.when(parse_object(F.col("value")).isNotNull(), F.concat(F.array_distinct(keys), F.array(F.lit(None).cast("string"))))
    marked = lines.select(F.explode(per_line).alias("field"))
    return marked.groupBy("field").agg(F.count(F.lit(1)).alias("n_lines"))


def field_inventory(lines: DataFrame) -> DataFrame:
    """Every top-level key of the JSON-object lines, with lines carrying it and their share."""
    counts = key_counts(lines)
    total = F.max(F.when(F.col("field").isNull(), F.col("n_lines"))).over(Window.partitionBy())
    return (counts.withColumn("share", F.col("n_lines") / total)
            .where(F.col("field").isNotNull()).orderBy("field"))
