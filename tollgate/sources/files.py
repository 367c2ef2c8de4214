"""Generic file sources: CSV with a header and JSON lines with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header row and RFC 4180 quoting; empty fields are null.

    Pass a schema to skip inference (inference reads the data an extra time).
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
              .option("multiLine", True))
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType, fail_fast: bool = False) -> DataFrame:
    """One JSON object per line read with a declared schema.

    By default a malformed line keeps its text in ``_corrupt_record`` (null elsewhere);
    with ``fail_fast`` the first malformed line fails the job.
    """
    fields = list(schema.fields)
    if not fail_fast and "_corrupt_record" not in schema.fieldNames():
        fields.append(T.StructField("_corrupt_record", T.StringType()))
    mode = "FAILFAST" if fail_fast else "PERMISSIVE"
    return spark.read.schema(T.StructType(fields)).option("mode", mode).json(path)
