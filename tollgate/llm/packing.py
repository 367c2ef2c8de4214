"""Packing documents into training sequences by vector bin packing.

A sequence has three limits: tokens, pieces and loss-bearing tokens.  Each task fills one
sequence after another from a stock of waiting examples: next comes the example whose size
vector has the largest dot product with what is left of the three limits, among those that
fit.  When none fits, an example is cut to fill the sequence.  What remains at the end of a
task is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.tokens import TEXTS_AT_ONCE, encoder

STOCK = 1024
LEAST_PIECE = 16
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long")


def pack_documents(docs: DataFrame, definition: str, end_id: int, prompt: str | None = None,
                   max_tokens: int = 2048, max_pieces: int = 128, max_loss_tokens: int = 2048) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, loss_tokens, sequence_id, offset.

    A document is the ids of ``prompt`` (a column whose tokens bear no loss; none by
    default), of its text and ``end_id``; each id lies in exactly one piece.  ``ids`` are
    little-endian unsigned 32-bit integers.  Null and empty texts are the end id alone.
    Repeated rows are packed each time, and rows without a doc_id like others.  Further
    columns are ignored, and an empty table gives an empty result.  Sequences that are
    neither full nor a power of two long lack fewer than 16 tokens.
    """
    lead = F.lit(None) if prompt is None else F.col(prompt)
    rows = docs.select(F.col("doc_id").cast("long"), lead.cast("string").alias("prompt"), F.col("text").cast("string"))
    return rows.mapInArrow(_packer(definition, end_id, np.array([max_tokens, max_pieces, max_loss_tokens])), PIECES)


def _packer(definition: str, end_id: int, limits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition), np.array([end_id], "<u4")
        stock = Stock(limits, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                prompts, texts = (encode.encode(part[c]) for c in ("prompt", "text"))
                encoded = zip(part["doc_id"].to_pylist(), prompts, texts)
                while some := list(islice(encoded, STOCK // 4)):
                    for doc, lead, body in some:
                        stock.add(doc, np.concatenate([np.frombuffer(lead + body, "<u4"), end]), len(lead) // 4)
                    stock.pack(STOCK)
                    yield from stock.taken()
        stock.pack(0)
        yield from stock.taken()
        pa.default_memory_pool().release_unused()
    return pack


class Stock:
    """Examples that wait for a sequence, as (document, ids, first token with loss, first token left)."""

    def __init__(self, limits: np.ndarray, first_sequence: int) -> None:
        self.limits, self.sequence = limits, first_sequence
        self.waiting: list[tuple] = []
        self.pieces: list[tuple] = []

    def add(self, doc: int | None, ids: np.ndarray, loss_from: int) -> None:
        """Take in a document; whole sequences are cut from it at once."""
        start, most = 0, int(self.limits[0])
        while len(ids) - start >= most and self._size((doc, ids, loss_from, start), start + most)[2] <= self.limits[2]:
            self._close([(doc, ids, loss_from, start, start + most)], most)
            start += most
        if start < len(ids):
            self.waiting.append((doc, ids, loss_from, start))

    def pack(self, keep: int) -> None:
        """Fill sequences until at most ``keep`` examples wait."""
        if len(self.waiting) <= keep:
            return
        waiting = self.waiting
        sizes = np.array([self._size(x, len(x[1])) for x in waiting], float)
        open_ = np.ones(len(waiting), bool)
        while open_.sum() > keep:
            left, pieces = self.limits.astype(float), []
            while left[0] > 0 and left[1] > 0 and open_.any():
                fits = open_ & (sizes <= left).all(axis=1)
                if fits.any():
                    at = int(np.argmax(np.where(fits, sizes @ (left / self.limits ** 2), -1)))
                    to = len(waiting[at][1])
                else:
                    at = int(np.argmax(np.where(open_, sizes[:, 0], -1)))
                    doc, ids, loss_from, start = waiting[at]
                    to = int(min(len(ids), start + left[0], max(start, loss_from) + left[2]))
                    if to - start < LEAST_PIECE:
                        break
                pieces.append((*waiting[at], to))
                left -= self._size(waiting[at], to)
                open_[at] = to < len(waiting[at][1])
                waiting[at] = (*waiting[at][:3], to)
                sizes[at] = self._size(waiting[at], len(waiting[at][1]))
            self._close(pieces, int(self.limits[0] - left[0]))
        self.waiting = [x for x, o in zip(waiting, open_) if o]

    @staticmethod
    def _size(example: tuple, to: int) -> tuple[int, int, int]:
        _, _, loss_from, start = example
        return to - start, 1, max(0, to - max(start, loss_from))

    def _close(self, pieces: list[tuple], tokens: int) -> None:
        """Give the pieces a sequence, or several of a power of two each if much is missing."""
        short = self.limits[0] - tokens >= LEAST_PIECE
        room = 1 << (tokens.bit_length() - 1) if short else tokens
        offset = 0
        for doc, ids, loss_from, start, to in pieces:
            while start < to:
                end = min(to, start + room - offset)
                self.pieces.append((doc, start, end - start, ids[start:end].tobytes(), len(ids),
                                    max(0, end - max(start, loss_from)), self.sequence, offset))
                offset, start = offset + end - start, end
                if offset == room:
                    self.sequence, tokens, offset = self.sequence + 1, tokens - room, 0
                    room = 1 << (tokens.bit_length() - 1) if tokens else 0

    def taken(self) -> Iterator[pa.RecordBatch]:
        pieces, self.pieces = self.pieces, []
        if pieces:
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)],
                                             names=[c.split()[0] for c in PIECES.split(", ")])
