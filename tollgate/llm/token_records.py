"""Token ids as length-delimited binary records with a separate offset index.

Each document is one TFRecord: its length in bytes (64 bits), a masked CRC-32C of the
length, the ids, and a masked CRC-32C of the ids.  Ids are little-endian unsigned integers
of 16 bits if the vocabulary allows, else 32.  Documents are written in order of their id,
one file per task; the index, a Parquet table, says where each record lies, so that any
subset can be read in any order.  A file counts only if its task's index rows were
committed, so repeated tasks leave no half-written or double records.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.storage import make_folder, resolve
from tollgate.llm.tokens import TEXTS_AT_ONCE, encoder
from tollgate.session import delete_at_exit, materialize, new_output_dir

DOCUMENTS_AT_ONCE = 512
BLOCK_WORDS = 64
INDEX = "doc_id long, file string, position long, bytes long, n_tokens long, start long, width int"


def write_token_records(docs: DataFrame, definition: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode and write all documents; returns the index.

    ``start`` counts the ids of all documents before this one.  Null and empty texts have
    the end id alone.  Rows repeating a doc_id are written next to each other, one record
    each; rows without one come first.  Further columns are ignored, and an empty table
    gives an empty index.  Without ``folder`` the files go below the session's shared
    folder and are deleted when the application ends.
    """
    spark, target = docs.sparkSession, folder or new_output_dir(docs.sparkSession, "token-records")
    make_folder(target)
    if folder is None:
        delete_at_exit(spark, target)
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    written = materialize(ordered.mapInArrow(_writer(target, definition, end_id), INDEX), "record-index")
    files = written.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return written.join(F.broadcast(before), "file").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_token_records(index: DataFrame) -> DataFrame:
    """doc_id, start and ids (little-endian unsigned 32-bit) of the records that an index names.

    A record whose length or checksums don't match its frame stops the job.
    """
    return index.mapInArrow(_read, "doc_id long, start long, ids binary")


def _writer(folder: str, definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        system, root = resolve(folder)
        name, position, start = f"{uuid.uuid4().hex}.tfrecord", 0, 0
        rows = (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, TEXTS_AT_ONCE))
        part = next(rows, None)
        if part is None:
            return
        with system.open_output_stream(f"{root}/{name}") as out:
            while part is not None:
                ids = [np.frombuffer(x + end, "<u4").astype(f"<u{width}") for x in encode.encode(part["text"])]
                framed = frame([x.tobytes() for x in ids])
                out.write(b"".join(framed))
                counts, sizes = np.array([len(x) for x in ids]), np.array([len(x) for x in framed])
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([f"{folder}/{name}"] * n), pa.array(position + np.cumsum(sizes) - sizes),
                     pa.array(sizes), pa.array(counts), pa.array(start + np.cumsum(counts) - counts),
                     pa.array([width] * n, pa.int32())],
                    names=["doc_id", "file", "position", "bytes", "n_tokens", "start", "width"])
                position, start, part = position + int(sizes.sum()), start + int(counts.sum()), next(rows, None)
        pa.default_memory_pool().release_unused()
    return write


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file, name = None, None
    for batch in batches:
        for i in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            part = batch.slice(i, DOCUMENTS_AT_ONCE)
            records = []
            for path, position, size in zip(*(part[c].to_pylist() for c in ("file", "position", "bytes"))):
                if path != name:
                    if file is not None:
                        file.close()
                    system, local = resolve(path)
                    file, name = system.open_input_file(local), path
                records.append(file.read_at(size, position))
            ids = [np.frombuffer(data, f"<u{width}").astype("<u4").tobytes()
                   for data, width in zip(unframe(records), part["width"].to_pylist())]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["start"], pa.array(ids, pa.binary())],
                                             names=["doc_id", "start", "ids"])
    if file is not None:
        file.close()


def frame(data: list[bytes]) -> list[bytes]:
    """Each byte string as a TFRecord."""
    lengths = [struct.pack("<Q", len(x)) for x in data]
    return [n + a + x + b for n, a, x, b in zip(lengths, _masked(lengths), data, _masked(data))]


def unframe(records: list[bytes]) -> list[bytes]:
    """The contents of whole TFRecords, checked."""
    lengths, data = [r[:8] for r in records], [r[12:-4] for r in records]
    for record, n, a, x, b in zip(records, lengths, _masked(lengths), data, _masked(data)):
        if record[8:12] != a or record[-4:] != b or struct.unpack("<Q", n)[0] != len(x):
            raise ValueError("damaged record")
    return data


def _masked(data: list[bytes]) -> list[bytes]:
    crc = crc32c(data)
    masked = ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
    raw = masked.astype("<u4").tobytes()
    return [raw[i:i + 4] for i in range(0, len(raw), 4)]


def _byte_tables() -> np.ndarray:
    tables = np.zeros((4, 256), np.uint32)
    tables[0] = np.arange(256)
    for _ in range(8):
        tables[0] = np.where(tables[0] & 1, (tables[0] >> 1) ^ np.uint32(0x82F63B78), tables[0] >> 1)
    for k in range(1, 4):
        tables[k] = (tables[k - 1] >> 8) ^ tables[0][tables[k - 1] & 255]
    return tables


def _spread(tables: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Look up the four bytes of each value, highest byte in the first table."""
    return tables[3][x & 255] ^ tables[2][(x >> 8) & 255] ^ tables[1][(x >> 16) & 255] ^ tables[0][x >> 24]


def _skip_tables() -> np.ndarray:
    """What a checksum becomes after a block of zeros, by byte."""
    state = np.arange(256, dtype=np.uint32) << np.array([[24], [16], [8], [0]], np.uint32)
    for _ in range(BLOCK_WORDS):
        state = _spread(_WORD, state)
    return state


_WORD = _byte_tables()
_SKIP = _skip_tables()


def crc32c(data: list[bytes]) -> np.ndarray:
    """CRC-32C of many byte strings at once.

    Leading zeros don't change a checksum that starts from 0, so all strings are aligned at
    their ends to whole blocks; the blocks of all strings are worked through side by side,
    then their checksums are joined.  The usual start value is applied to the first four
    bytes; shorter strings are done byte by byte.
    """
    out = np.zeros(len(data), np.uint32)
    long = [i for i, x in enumerate(data) if len(x) >= 4]
    for i in set(range(len(data))) - set(long):
        state = 0xFFFFFFFF
        for byte in data[i]:
            state = (state >> 8) ^ int(_WORD[0][(state ^ byte) & 255])
        out[i] = state ^ 0xFFFFFFFF
    if not long:
        return out
    size = 4 * BLOCK_WORDS
    sizes = np.array([len(data[i]) for i in long])
    blocks = -(-sizes // size)
    ends = np.cumsum(blocks)
    flat = np.zeros(int(ends[-1]) * size, np.uint8)
    for i, end, n in zip(long, (ends * size).tolist(), sizes.tolist()):
        flat[end - n:end] = np.frombuffer(data[i], np.uint8)
        flat[end - n:end - n + 4] ^= 255
    words = flat.view("<u4").reshape(-1, BLOCK_WORDS)
    state = np.zeros(len(words), np.uint32)
    for k in range(BLOCK_WORDS):
        state = _spread(_WORD, state ^ words[:, k])
    total = np.zeros(len(long), np.uint32)
    order = np.argsort(-blocks, kind="stable")
    for left in range(int(blocks.max()), 0, -1):
        at = order[:int(np.searchsorted(-blocks[order], -left, "right"))]
        total[at] = _spread(_SKIP, total[at]) ^ state[ends[at] - left]
    out[long] = total ^ np.uint32(0xFFFFFFFF)
    return out
