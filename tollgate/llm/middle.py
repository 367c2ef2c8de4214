"""Documents for fill-in-the-middle training: cut in three between lines and put in a new order.

Where the lines of the texts end is kept in an index that learns their offsets by rank:
straight segments, each as long as all its offsets lie within a bounded distance of the line,
and for every offset its small distance from it.  A cut after so many lines is looked up by
predicting its offset and adding the distance, which gives it exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MAX_ERROR = 8191
ADDED = {"n_lines": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long"}


class RankIndex:
    """Growing offsets by rank, as straight segments and residuals of 16 bits."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR) -> None:
        first, slopes = [], []
        at = 0
        while at < len(offsets):
            size, slope = _segment(offsets[at:], max_error)
            first.append(at)
            slopes.append(slope)
            at += size
        self.first, self.slopes = np.array(first, np.int64), np.array(slopes)
        self.bases = offsets[self.first]
        self.residuals = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int16)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, "right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.first[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.residuals[ranks]


def _segment(offsets: np.ndarray, max_error: int) -> tuple[int, float]:
    """How many offsets one line from the first of them meets within ``max_error``, and its slope.

    Each offset narrows the slopes that are left; looks at ever longer runs until none is.
    """
    size = 256
    while True:
        rise = offsets[1:size] - offsets[0]
        run = np.arange(1, len(rise) + 1)
        least = np.maximum.accumulate((rise - max_error) / run)
        most = np.minimum.accumulate((rise + max_error) / run)
        met = int(np.searchsorted(least > most, True))
        if met < len(rise) or size >= len(offsets):
            return met + 1, float(least[met - 1] + most[met - 1]) / 2 if met else 0.0
        size *= 4


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``docs`` (doc_id, text and more) with the text rearranged, and n_lines, form, prefix_chars, middle_chars.

    A line ends behind its line feed.  Both cuts, each between two lines or at an end, and the form
    depend on the seed and doc_id alone.  ``psm`` is prefix, suffix, middle, each behind its mark, and
    ``spm`` is suffix, prefix, middle.  A text stays ``plain``, with null lengths, if it is empty, holds
    one of the marks, or isn't among the ``percent`` to rearrange.  Lengths are in characters.

    A null text counts as empty and becomes it; a null doc_id draws as an empty one.  Repeated rows
    are cut alike, other columns stay as they are (those called like the added ones are replaced),
    and an empty table gives an empty result.
    """
    kept = docs.drop(*ADDED)
    schema = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in ADDED.items()}).schema
    return kept.mapInArrow(_rearranger(seed, percent, suffix_first_percent), schema)


def original_text(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its result."""
    part = lambda mark, end: F.substring_index(F.substring_index(text, mark, -1), end, 1)
    middle = F.substring_index(text, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))).otherwise(text))


def line_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """0 and the end of every line of a slice of texts; a text's last line may lack its line feed."""
    return np.unique(np.concatenate([[0], np.flatnonzero(data == 10) + 1, offsets]))


def _marked(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold one of the marks."""
    found = np.zeros(len(offsets) - 1, bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        a, b, c = mark.encode()
        at = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c))
        row = np.searchsorted(offsets, at, "right") - 1
        found[row[at + 3 <= offsets[row + 1]]] = True
    return found


def _draws(seed: int, doc_ids: list[int | None]) -> np.ndarray:
    """Four numbers below 2^32 for each document."""
    keys = (f"{seed}:{'' if i is None else i}".encode() for i in doc_ids)
    return np.frombuffer(b"".join(hashlib.sha256(key).digest()[:16] for key in keys), ">u4").reshape(-1, 4).astype(np.int64)


def _rearranger(seed: int, percent: int, suffix_first_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch["text"]):
                part = batch.slice(first, len(offsets) - 1)
                ends = line_ends(data, offsets)
                index, before = RankIndex(ends), np.searchsorted(ends, offsets)
                lines, draws = np.diff(before), _draws(seed, part["doc_id"].to_pylist())
                ranks = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1) + before[:-1, None]
                cuts = index.offsets(ranks)
                plain = (lines == 0) | _marked(data, offsets) | (draws[:, 2] % 100 >= percent)
                forms = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first_percent, "spm", "psm"))
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                texts, whole = [], data.tobytes()
                for form, start, (a, b), end in zip(forms.tolist(), offsets[:-1].tolist(), cuts.tolist(), offsets[1:].tolist()):
                    if form == "psm":
                        texts.append(b"".join((p, whole[start:a], s, whole[b:end], m, whole[a:b])))
                    elif form == "spm":
                        texts.append(b"".join((s, whole[b:end], p, whole[start:a], m, whole[a:b])))
                    else:
                        texts.append(whole[start:end])
                kept = [pa.array(texts, pa.binary()).cast(pa.string()) if name == "text" else column
                        for name, column in zip(part.schema.names, part.columns)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(lines, pa.int64()), pa.array(forms.tolist(), pa.string()),
                     pa.array(chars[cuts[:, 0]] - chars[offsets[:-1]], pa.int64(), mask=plain),
                     pa.array(chars[cuts[:, 1]] - chars[cuts[:, 0]], pa.int64(), mask=plain)],
                    names=[*part.schema.names, *ADDED])
    return run
