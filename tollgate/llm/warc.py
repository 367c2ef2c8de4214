"""Web pages as WARC 1.1 archives, and back.

Writing: each page is a response record whose HTTP body is framed in chunks; a page whose
payload an earlier page id already has becomes a revisit record that points there.  A block
longer than a segment is continued in further records.  Every record is a gzip member of its
own, as crawlers write them.

Reading: continuation records are grouped by the record they continue, put in order by
segment number and checked against the total length; then the chunks are joined.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.storage import make_folder, resolve
from tollgate.session import delete_at_exit, materialize, new_output_dir

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 16
BATCH_BYTES = 4 << 20
RECORDS = ("record_id string, origin_id string, segment int, total_bytes long, type string, url string, "
           "refers_to string, digest string, block binary")
PAYLOADS = "record_id string, type string, url string, refers_to string, digest string, payload binary"


def write_archives(pages: DataFrame, folder: str | None = None, revisit_bytes: int = 0,
                   date: str = "2024-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write all pages (page_id, url, html); returns (file, records), one row per archive.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the smallest
    page_id is the response and the others revisit it.  A null html is an empty payload, a
    null url is left out of its record, and repeated rows are records of their own.
    Further columns are ignored, and an empty table gives no archives.  Without ``folder``
    the archives go below the session's shared folder until the application ends.
    """
    spark, target = pages.sparkSession, folder or new_output_dir(pages.sparkSession, "archives")
    make_folder(target)
    if folder is None:
        delete_at_exit(spark, target)
    rows = (pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
            .withColumn("key", F.when(F.octet_length("payload") >= revisit_bytes, F.sha1("payload"))))
    copied = (rows.filter("key is not null").groupBy("key").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    known = rows.join(copied, "key", "left").select(
        "page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    return materialize(known.mapInArrow(_writer(target, date, segment_bytes), "file string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per page record of the archives that ``file`` names.

    record_id, type, url, refers_to, digest (SHA-1 of the payload in base32) and payload.
    Each archive is read by a task of its own.  Records in one piece are read where they lie;
    only segments are shuffled.  An
    incomplete record (a segment missing, or a wrong total length) has a null payload.
    """
    files = archives.select("file").distinct()
    files = files.repartition(max(1, files.count()))
    whole = files.mapInArrow(_reader(segments=False), RECORDS).select("record_id", "type", "url", "refers_to", "digest", "block")
    parts = (files.mapInArrow(_reader(segments=True), RECORDS)
             .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
             .agg(*[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "url", "refers_to", "digest")],
                  F.max("total_bytes").alias("total_bytes"),
                  F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts")))
    joined = F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["block"]))
    complete = ((F.octet_length("block") == F.col("total_bytes")) & (F.element_at("parts", -1)["segment"] == F.size("parts")))
    rejoined = parts.withColumn("block", joined).withColumn("block", F.when(complete, F.col("block")))
    return whole.union(rejoined.select(whole.columns)).mapInArrow(_decode, PAYLOADS)


def _header(**fields: object) -> bytes:
    lines = [f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode()


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_records(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of a page, one or more if its block is longer than a segment."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is None:
        chunks = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
        body = b"".join(b"%X\r\n%b\r\n" % (len(c), c) for c in chunks)
        block = http + b"Transfer-Encoding: chunked\r\n\r\n" + body + b"0\r\n\r\n"
    else:
        block = http + b"\r\n"
    cuts = range(0, len(block), segment_bytes)
    for number, start in enumerate(cuts, 1):
        part, last = block[start:start + segment_bytes], number == len(cuts)
        several = len(cuts) > 1
        first = {
            "WARC_Type": "response" if refers_to is None else "revisit", "WARC_Record_ID": f"<{record_id}>",
            "WARC_Target_URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
            "WARC_Payload_Digest": "sha1:" + _digest(payload), "WARC_Refers_To": refers_to and f"<{refers_to}>",
            "WARC_Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        further = {"WARC_Type": "continuation", "WARC_Record_ID": f"<urn:uuid:{uuid.uuid4()}>",
                   "WARC_Segment_Origin_ID": f"<{record_id}>",
                   "WARC_Segment_Total_Length": len(block) if last else None}
        yield _header(**(first if number == 1 else further), WARC_Date=date,
                      WARC_Segment_Number=number if several else None,
                      Content_Type="application/http;msgtype=response", Content_Length=len(part)) + part + b"\r\n\r\n"


def _writer(folder: str, date: str, segment_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        system, root = resolve(folder)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            while batch is not None:
                for page, url, payload, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                    original = None if not refers_to.is_valid else f"urn:page:{refers_to}"
                    for record in page_records(f"urn:page:{page}#{name[:16]}-{n}", url.as_py(), payload.as_py(), original,
                                               date, segment_bytes):
                        out.write(gzip.compress(record, 6, mtime=0))
                    n += 1
                batch = next((b for b in batches if b.num_rows), None)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([n])], names=["file", "records"])
    return write


def records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower case) and block of each record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _reader(segments: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4, pa.binary()]
    names = [c.split()[0] for c in RECORDS.split(", ")]
    bare = lambda value: value and value.strip("<>")
    number = lambda value: value and int(value)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                system, local = resolve(path)
                with system.open_input_stream(local, compression=None) as raw:
                    rows, size = [], 0
                    for f, block in records(gzip.GzipFile(fileobj=raw)):
                        if ("warc-segment-number" in f) != segments or f.get("warc-type") not in ("response", "revisit", "continuation"):
                            continue
                        rows.append((bare(f.get("warc-record-id")), bare(f.get("warc-segment-origin-id")),
                                     number(f.get("warc-segment-number")), number(f.get("warc-segment-total-length")),
                                     f["warc-type"], f.get("warc-target-uri"), bare(f.get("warc-refers-to")),
                                     (f.get("warc-payload-digest") or "").removeprefix("sha1:"), block))
                        size += len(block)
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
    return read


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, with its chunks joined if it is framed in chunks."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head):
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [None if b is None or kind == "revisit" else http_payload(b)
                    for kind, b in zip(batch["type"].to_pylist(), batch["block"].to_pylist())]
        digests = [given if p is None else _digest(p) for given, p in zip(batch["digest"].to_pylist(), payloads)]
        yield pa.RecordBatch.from_arrays(
            [batch["record_id"], batch["type"], batch["url"], batch["refers_to"], pa.array(digests, pa.string()),
             pa.array(payloads, pa.binary())], names=[c.split()[0] for c in PAYLOADS.split(", ")])
