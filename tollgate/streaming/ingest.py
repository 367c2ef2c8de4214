"""Structured Streaming versions of the request pricing and feed ingest jobs.

Both read Parquet files as they land in a folder (declared schema, no inference), run
the same column expressions as the batch jobs and append to Parquet tables through
Spark's file sink.  The file sink commits each micro-batch in its own log under the
checkpoint, so a stopped query restarted from its checkpoint neither loses nor
repeats rows.

Price requests: copies and retries of a request must add no row, whenever they arrive,
so requests are deduplicated on ``request_id`` with streaming state (one entry per id in
a RocksDB state store, partitioned by id across tasks; no watermark, because a retry
may come arbitrarily late).  Pricing itself is stateless.

Feed lines: one query appends typed transactions, a second query over the same source
appends quarantined lines; each has its own checkpoint, so each sink is exactly-once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollgate.plans.pricing import priced_requests_of
from tollgate.sources import feed
from tollgate.sources import requests as R


@dataclass(frozen=True)
class StreamPaths:
    source: str
    output: str
    checkpoint: str
    quarantine: str | None = None


def _read(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """Files as they land; a micro-batch takes all that wait unless a limit is given."""
    reader = spark.readStream.schema(schema)
    return (reader if max_files_per_trigger is None else reader.option("maxFilesPerTrigger", max_files_per_trigger)).parquet(path)


def _write(df: DataFrame, output: str, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def priced_request_stream(requests: DataFrame) -> DataFrame:
    """Streaming requests deduplicated by id and priced: request_id, valid, price, feasible."""
    distinct = requests.dropDuplicates(["request_id"]).select("request_id", "body")
    return priced_requests_of(R.parse_requests(distinct)).select("request_id", "valid", "price", "feasible")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_price_request_stream(spark: SparkSession, paths: StreamPaths, available_now: bool = True,
                               max_files_per_trigger: int | None = None, disk_state: bool = True) -> StreamingQuery:
    """Price request files as they land; returns the running query.

    With ``disk_state`` the session's streaming state lives in RocksDB on local disk
    (checkpointed with the query) rather than in executor memory, because the seen
    request ids grow with the stream.
    """
    if disk_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    source = _read(spark, paths.source, R.RAW_REQUEST_SCHEMA, max_files_per_trigger)
    return _write(priced_request_stream(source), paths.output, paths.checkpoint, available_now,
                  "priced_requests")


def start_transaction_feed_stream(spark: SparkSession, paths: StreamPaths, available_now: bool = True,
                                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Ingest feed files as they land: typed rows and quarantined lines, two sinks."""
    if not paths.quarantine:
        raise ValueError("the feed stream needs a quarantine path")
    lines = _read(spark, paths.source, feed.RAW_FEED_SCHEMA, max_files_per_trigger)
    typed = _write(feed.parse_lines(lines), paths.output, f"{paths.checkpoint}/transactions",
                   available_now, "feed_transactions")
    bad = _write(feed.bad_lines(lines), paths.quarantine, f"{paths.checkpoint}/quarantine",
                 available_now, "feed_quarantine")
    return [typed, bad]


def run_until_caught_up(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, raising their error if they failed."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
