"""Reading the raw tables of a data folder.

A data folder holds one Parquet dataset per table (``<name>.parquet``).  Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_TXN = "card_txn"
HOLDOUT_SCORES = "holdout_scores"
ACCOUNT_TXN_LINES = "account_txn_lines"
ACCOUNT_TXN_NEW_LINES = "account_txn_new_lines"
BOOKING_HISTORY = "booking_history"
PRICE_REQUESTS = "price_requests"

PROJECT_TABLES = (CARD_TXN, HOLDOUT_SCORES, ACCOUNT_TXN_LINES, ACCOUNT_TXN_NEW_LINES, BOOKING_HISTORY, PRICE_REQUESTS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table to a path that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
