"""Account transaction jobs: ingest, quarantine, profile, clean, and fraud rates.

``parsed_transactions`` is the typed table every other job starts from.  Cleaning
follows a fixed order: entirely null columns are dropped (one aggregation decides
which), time and match features and the credit share are derived from the values as
parsed, identifiers and raw dates are dropped, codes become categorical text, missing
categories become ``'None'`` and zero amounts become 0.01 so they can be logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.dates import weekday_monday0
from tollgate.functions.jsontext import mark_bare_values, written_value
from tollgate.operators import profile
from tollgate.session import local_frame, materialize, new_output_dir
from tollgate.sources import feed
from tollgate.sources.files import scan_csv
from tollgate.sources.tables import ACCOUNT_TXN_LINES, ACCOUNT_TXN_NEW_LINES, read_table, write_table

log = logging.getLogger(__name__)

# Columns removed by cleaning: identifiers, card codes, raw dates and free text.
DROPPED_COLUMNS = ("accountNumber", "customerId", "cardCVV", "enteredCVV", "cardLast4Digits",
                   "transactionDateTime", "currentExpDate", "accountOpenDate",
                   "dateOfLastAddressChange", "merchantName")
# Numeric codes turned into categorical text, nulls first set to 0.
CODE_COLUMNS = ("posEntryMode", "posConditionCode")
# Categories whose nulls become the string 'None'.
FILLED_CATEGORIES = ("acqCountry", "merchantCountryCode", "transactionType")
# Money columns where exactly 0 becomes 0.01.
MONEY_COLUMNS = ("creditLimit", "transactionAmount", "currentBalance")


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNT_TXN_LINES)


def parsed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_lines(lines_of(spark, data_dir))


def parse_transaction_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed transactions with the declared schema; bad lines go to a quarantine table.

    Writes ``<output>/transactions`` and ``<output>/quarantine`` and returns the typed
    table as read back.  Each table is written from its own scan of the feed: scanning
    the text twice is cheaper than caching the whole raw feed between the writes.
    """
    base = output_dir or new_output_dir(spark, "account_feed")
    lines = lines_of(spark, data_dir)
    write_table(feed.parse_lines(lines), f"{base}/transactions")
    write_table(feed.bad_lines(lines), f"{base}/quarantine")
    return spark.read.schema(feed.typed_schema()).parquet(f"{base}/transactions")


def import_transaction_files(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Typed transactions from a folder of text files with one JSON object per line.

    Works like ``parse_transaction_lines``, but lines have no number here: only the files'
    text is read, and how the lines are spread over files doesn't matter.
    """
    base = output_dir or new_output_dir(spark, "account_feed_files")
    lines = spark.read.text(folder)
    write_table(feed.parse_lines(lines, keep=()), f"{base}/transactions")
    write_table(feed.bad_lines(lines, keep=()), f"{base}/quarantine")
    return spark.read.parquet(f"{base}/transactions")


def bad_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are not one JSON object, with the reason."""
    return feed.bad_lines(lines_of(spark, data_dir))


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field name used in the feed, with the lines carrying it."""
    return feed.field_inventory(lines_of(spark, data_dir))


def transaction_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape(parsed_transactions(spark, data_dir))


def transaction_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(parsed_transactions(spark, data_dir))


def transaction_all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.all_null_columns(parsed_transactions(spark, data_dir))


def transactions_without_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.drop_all_null_columns(parsed_transactions(spark, data_dir))


# ---------------------------------------------------------------------------
# Derived features

def _col_or_null(df: DataFrame, name: str, kind: str = "string") -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(kind)


def time_features(df: DataFrame) -> list[Column]:
    ts = _col_or_null(df, "transactionDateTime", "timestamp_ntz")
    return [F.hour(ts).alias("hour"), weekday_monday0(ts).alias("day")]


def match_flags(df: DataFrame) -> list[Column]:
    def same(a: str, b: str, kind: str) -> Column:
        return F.coalesce(_col_or_null(df, a, kind) == _col_or_null(df, b, kind), F.lit(False))
    return [same("cardCVV", "enteredCVV", "bigint").alias("cvv_match"),
            same("acqCountry", "merchantCountryCode", "string").alias("country_match")]


def credit_share(df: DataFrame) -> Column:
    return F.try_divide(_col_or_null(df, "availableMoney", "double"),
                        F.nullif(_col_or_null(df, "creditLimit", "double"), F.lit(0.0))).alias("credit_share")


def transaction_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parsed_transactions(spark, data_dir)
    return df.select("line_id", *time_features(df))


def transaction_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parsed_transactions(spark, data_dir)
    return df.select("line_id", *match_flags(df))


def transaction_credit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parsed_transactions(spark, data_dir)
    return df.select("line_id", credit_share(df))


def clean(df: DataFrame) -> DataFrame:
    """Clean typed transactions whose entirely null columns are already dropped."""
    hour, day = time_features(df)
    cvv, country = match_flags(df)
    derived = df.select("*", hour, day, cvv, credit_share(df), country)
    keep = [c for c in derived.columns if c not in DROPPED_COLUMNS]
    out = []
    for c in keep:
        col = F.col(c)
        if c in CODE_COLUMNS or c in ("hour", "day"):
            zero = F.lit(0.0) if c in CODE_COLUMNS else F.lit(0)
            col = F.coalesce(col, zero).cast("string")
        elif c in FILLED_CATEGORIES:
            col = F.coalesce(col, F.lit("None"))
        elif c in MONEY_COLUMNS:
            col = F.when(col == 0, F.lit(0.01)).otherwise(col)
        out.append(col.alias(c))
    return derived.select(*out)


def cleaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions.  The typed table is written to the shared folder first, so
    the JSON is parsed once for both the null-column scan and the cleaning."""
    typed = materialize(parsed_transactions(spark, data_dir), "typed_transactions")
    return clean(profile.drop_all_null_columns(typed))


def clean_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Full cleaning of the account transactions; writes and returns the cleaned table."""
    path = output_dir or new_output_dir(spark, "clean_transactions")
    write_table(cleaned_transactions(spark, data_dir), path)
    return spark.read.parquet(path)


# Categorical columns whose values are compared between the known and the new feed.
COMPARED_COLUMNS = ("acqCountry", "merchantCountryCode", "merchantCategoryCode", "posEntryMode",
                    "posConditionCode", "transactionType", "hour", "day")


def new_feed_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each category occurs in the known and in the new feed, and which are new.

    The shuffle carries one row per task, column and value.  Shares refer to all cleaned
    rows of a feed, those without the value's column included.
    """
    def values(table: str) -> DataFrame:
        rows = clean(feed.parse_lines(read_table(spark, data_dir, table)))
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in COMPARED_COLUMNS]
        return rows.select(F.inline(F.array(*pairs)), F.lit(table == ACCOUNT_TXN_NEW_LINES).alias("is_new"))

    counts = values(ACCOUNT_TXN_LINES).unionByName(values(ACCOUNT_TXN_NEW_LINES)).groupBy("column_name", "value").agg(
        F.count_if(~F.col("is_new")).alias("n_known"), F.count_if("is_new").alias("n_new"))
    share = lambda n: F.try_divide(F.col(n).cast("double"), F.sum(n).over(Window.partitionBy("column_name")))
    return (counts.select("*", share("n_known").alias("share_known"), share("n_new").alias("share_new"),
                          (F.col("n_known") == 0).alias("unseen"))
            .where(F.col("value").isNotNull()))


# ---------------------------------------------------------------------------
# Fraud rates

def _rates(df: DataFrame, keys: list) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.count_if(F.col("isFraud")).alias("n_fraud"))
            .withColumn("fraud_rate", F.col("n_fraud") / F.col("n_rows")))


def fraud_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per transaction type and per merchant category, in one pass."""
    df = parsed_transactions(spark, data_dir).where(F.col("isFraud").isNotNull())
    pairs = F.array(
        F.struct(F.lit("transactionType").alias("grouping"), F.col("transactionType").alias("value")),
        F.struct(F.lit("merchantCategoryCode").alias("grouping"), F.col("merchantCategoryCode").alias("value")))
    long = df.select(F.inline(pairs), "isFraud").where(F.col("value").isNotNull())
    return _rates(long, ["grouping", "value"])


def fraud_rate_by_hour_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parsed_transactions(spark, data_dir)
    df = df.where(F.col("transactionDateTime").isNotNull() & F.col("isFraud").isNotNull())
    return _rates(df.select(*time_features(df), "isFraud"), ["day", "hour"])


def fraud_rate_by_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parsed_transactions(spark, data_dir).where(F.col("isFraud").isNotNull())
    return _rates(df.select(*match_flags(df), "isFraud"), ["cvv_match", "country_match"])


def fraud_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(parsed_transactions(spark, data_dir), "isFraud")


# ---------------------------------------------------------------------------
# JSON lines to CSV

def lines_to_csv(lines: DataFrame, path: str) -> tuple[list[str], int, int]:
    """Write the object lines as CSV with sorted columns.

    Returns the columns, the rows written and the lines skipped.

    Each field holds the JSON value as text: numbers as written, booleans as True and False.
    One pass counts the keys (and the object lines), one pass writes, and a plain row
    count of the input gives the skipped lines.
    """
    counts = feed.key_counts(lines).collect()
    fields = sorted(r["field"] for r in counts if r["field"] is not None)
    objects = sum(r["n_lines"] for r in counts if r["field"] is None)
    skipped = lines.count() - objects
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    marked = lines.withColumn("value", mark_bare_values(F.col("value")))
    rows = feed.objects(marked, schema, keep=()).select(*[written_value(F.col("_p")[f]).alias(f) for f in fields])
    (rows.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("quote", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return fields, objects, skipped


def transaction_lines_to_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Convert the JSON-lines feed to CSV and return the written rows read back as text.

    Writes ``<output>/csv`` (one header row per file) and ``<output>/report``, a one-row
    JSON table with the column count, the rows written and the lines skipped.
    """
    base = output_dir or new_output_dir(spark, "account_feed_csv")
    lines = lines_of(spark, data_dir)
    fields, written, skipped = lines_to_csv(lines, f"{base}/csv")
    report_schema = T.StructType([T.StructField("n_columns", T.IntegerType()),
                                  T.StructField("rows_written", T.LongType()),
                                  T.StructField("lines_skipped", T.LongType())])
    report = local_frame(spark, [(len(fields), written, skipped)], report_schema)
    report.coalesce(1).write.mode("errorifexists").json(f"{base}/report")
    log.info("wrote %s: %d columns, %d rows, %d lines skipped", base, len(fields), written, skipped)
    return scan_csv(spark, f"{base}/csv", T.StructType([T.StructField(f, T.StringType()) for f in fields]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the view account_txn_lines.

_IS_OBJECT_SQL = ("CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' "
                  "AND regexp_matches(value, '}\\s*$') ELSE false END")

_DUCK_TYPES = {"bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "boolean": "BOOLEAN",
               "timestamp_ntz": "TIMESTAMP"}

def _duck_field(name: str, kind: str) -> str:
    text = f"nullif(CASE WHEN o THEN json_extract_string(value, '$.{name}') END, '')"
    if kind == "boolean":
        return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
    return f"TRY_CAST({text} AS {_DUCK_TYPES[kind]}) AS {name}"


PARSED_TRANSACTIONS_SQL = (
    "SELECT line_id, "
    + ", ".join(_duck_field(name, kind) for name, kind in feed.FEED_FIELDS)
    + f" FROM (SELECT line_id, value, {_IS_OBJECT_SQL} AS o FROM account_txn_lines) WHERE o"
)

_P = f"WITH p AS ({PARSED_TRANSACTIONS_SQL})\n"

BAD_TRANSACTION_LINES_SQL = f"""
SELECT line_id, value, CASE WHEN regexp_matches(value, '^\\s*$') THEN 'empty' ELSE 'malformed' END AS reason
FROM account_txn_lines WHERE NOT ({_IS_OBJECT_SQL})
"""

JSON_FIELD_INVENTORY_SQL = f"""
WITH o AS (SELECT value FROM account_txn_lines WHERE {_IS_OBJECT_SQL}),
k AS (SELECT DISTINCT rowid_ AS r, unnest(json_keys(value)) AS field FROM (SELECT row_number() OVER () AS rowid_, value FROM o))
SELECT field, count(*) AS n_lines, count(*) / (SELECT count(*) FROM o) AS share FROM k GROUP BY field ORDER BY field
"""

TRANSACTION_NULL_COUNTS_SQL = _P + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null, count(*) AS n_rows, "
    f"(count(*) - count({name})) / nullif(count(*), 0) AS null_share FROM p"
    for name in ["line_id"] + [n for n, _ in feed.FEED_FIELDS])

TRANSACTION_ALL_NULL_COLUMNS_SQL = f"WITH n AS ({TRANSACTION_NULL_COUNTS_SQL})" + \
    " SELECT column_name FROM n WHERE n_rows > 0 AND n_null = n_rows"

TRANSACTION_TIME_FEATURES_SQL = _P + """
SELECT line_id, CAST(hour(transactionDateTime) AS INTEGER) AS hour,
       CAST(isodow(transactionDateTime) - 1 AS INTEGER) AS day FROM p
"""

TRANSACTION_MATCH_FLAGS_SQL = _P + """
SELECT line_id, coalesce(cardCVV = enteredCVV, false) AS cvv_match,
       coalesce(acqCountry = merchantCountryCode, false) AS country_match FROM p
"""

TRANSACTION_CREDIT_SHARE_SQL = _P + """
SELECT line_id, availableMoney / nullif(creditLimit, 0) AS credit_share FROM p
"""

FRAUD_RATE_BY_GROUP_SQL = _P + """
SELECT grouping, value, count(*) AS n_rows, count(*) FILTER (WHERE isFraud) AS n_fraud,
       count(*) FILTER (WHERE isFraud) / count(*) AS fraud_rate
FROM (SELECT 'transactionType' AS grouping, transactionType AS value, isFraud FROM p
      UNION ALL SELECT 'merchantCategoryCode', merchantCategoryCode, isFraud FROM p)
WHERE value IS NOT NULL AND isFraud IS NOT NULL GROUP BY grouping, value
"""

FRAUD_RATE_BY_HOUR_AND_DAY_SQL = _P + """
SELECT CAST(isodow(transactionDateTime) - 1 AS INTEGER) AS day, CAST(hour(transactionDateTime) AS INTEGER) AS hour,
       count(*) AS n_rows, count(*) FILTER (WHERE isFraud) AS n_fraud,
       count(*) FILTER (WHERE isFraud) / count(*) AS fraud_rate
FROM p WHERE transactionDateTime IS NOT NULL AND isFraud IS NOT NULL GROUP BY 1, 2
"""

FRAUD_RATE_BY_MATCH_FLAGS_SQL = _P + """
SELECT coalesce(cardCVV = enteredCVV, false) AS cvv_match, coalesce(acqCountry = merchantCountryCode, false) AS country_match,
       count(*) AS n_rows, count(*) FILTER (WHERE isFraud) AS n_fraud,
       count(*) FILTER (WHERE isFraud) / count(*) AS fraud_rate
FROM p WHERE isFraud IS NOT NULL GROUP BY 1, 2
"""

FRAUD_LABEL_BALANCE_SQL = _P + """
SELECT isFraud, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM p GROUP BY isFraud
"""

CLEAN_TRANSACTIONS_SQL = _P + """
SELECT line_id,
       CASE WHEN creditLimit = 0 THEN 0.01 ELSE creditLimit END AS creditLimit, availableMoney,
       CASE WHEN transactionAmount = 0 THEN 0.01 ELSE transactionAmount END AS transactionAmount,
       coalesce(acqCountry, 'None') AS acqCountry, coalesce(merchantCountryCode, 'None') AS merchantCountryCode,
       CAST(coalesce(posEntryMode, 0) AS DECIMAL(18, 1))::VARCHAR AS posEntryMode,
       CAST(coalesce(posConditionCode, 0) AS DECIMAL(18, 1))::VARCHAR AS posConditionCode,
       merchantCategoryCode, coalesce(transactionType, 'None') AS transactionType,
       CASE WHEN currentBalance = 0 THEN 0.01 ELSE currentBalance END AS currentBalance,
       cardPresent, expirationDateKeyInMatch, isFraud,
       coalesce(hour(transactionDateTime), 0)::VARCHAR AS hour,
       coalesce(isodow(transactionDateTime) - 1, 0)::VARCHAR AS day,
       coalesce(cardCVV = enteredCVV, false) AS cvv_match,
       availableMoney / nullif(creditLimit, 0) AS credit_share,
       coalesce(acqCountry = merchantCountryCode, false) AS country_match
FROM p
"""

TRANSACTIONS_WITHOUT_NULL_COLUMNS_SQL = _P + "SELECT * EXCLUDE (echoBuffer, merchantCity, merchantState, " \
    "merchantZip, posOnPremises, recurringAuthInd) FROM p"

_CATEGORY_SHIFT_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, {new} AS is_new FROM {feed_rows}"
    for c in COMPARED_COLUMNS for feed_rows, new in (("k", "false"), ("n", "true")))

NEW_FEED_CATEGORY_SHIFT_SQL = f"""
WITH k AS ({CLEAN_TRANSACTIONS_SQL}),
n AS ({CLEAN_TRANSACTIONS_SQL.replace("account_txn_lines", "account_txn_new_lines")}),
v AS ({_CATEGORY_SHIFT_ROWS})
SELECT column_name, value, count(*) FILTER (WHERE NOT is_new) AS n_known, count(*) FILTER (WHERE is_new) AS n_new,
       count(*) FILTER (WHERE NOT is_new) / nullif((SELECT count(*) FROM k), 0) AS share_known,
       count(*) FILTER (WHERE is_new) / nullif((SELECT count(*) FROM n), 0) AS share_new,
       count(*) FILTER (WHERE NOT is_new) = 0 AS unseen
FROM v WHERE value IS NOT NULL GROUP BY column_name, value
"""
