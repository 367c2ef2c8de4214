"""Text quality by a factorisation machine over hashed words, structure and metadata.

A text's features are its hashed words (weighted by the root of their share), how large a
share of its words has an odd structure (all capitals, symbol tails, bare symbols, repeats),
in steps, and its length.  The machine learns a weight and a short vector for each feature;
the pairwise terms are summed in linear time as half of (sum)^2 - sum of squares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.words import slices, word_hashes, word_spans

WORD_FEATURES = 1 << 14
STEPS = np.array([1e-9, 0.01, 0.03, 0.07, 0.15, 0.3, 0.5, 0.75])
STRUCTURE = 6
FEATURES = WORD_FEATURES + STRUCTURE * (len(STEPS) + 1) + 16
FACTORS = 8
ACCEPTED = 0.3

_UPPER, _LOWER, _SYMBOL = (np.zeros(256, np.int64) for _ in range(3))
_UPPER[65:91] = 1
_LOWER[97:123] = 1
_SYMBOL[list(b"!#$%&*+/:;<=>?@\\^_`{|}~[]")] = 1


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, columns: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The machine's value for each row, given as runs of (feature, value)."""
        scaled = self.factors[columns] * values[:, None]
        total = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled ** 2).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weights[columns] * values, starts) + 0.5 * ((total ** 2).sum(axis=1) - squares)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, values, first feature of each row) of a slice of texts; every row has some."""
    rows = len(offsets) - 1
    words, at = word_hashes(data, offsets)
    counts = np.diff(at)
    row = np.repeat(np.arange(rows), counts)
    first, last = word_spans(data, offsets)
    amount = lambda table: (lambda c: c[last + 1] - c[first])(np.concatenate([[0], np.cumsum(table[data])]))
    upper, lower, symbols, size = amount(_UPPER), amount(_LOWER), amount(_SYMBOL), last - first + 1
    repeated = np.zeros(len(words), bool)
    repeated[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    odd = [(upper > 1) & (lower == 0), (symbols > 1) & (symbols < size), symbols == size, symbols == 1, repeated, size > 24]
    shares = np.stack([np.bincount(row, x, rows) for x in odd]) / np.maximum(counts, 1)
    step = np.searchsorted(STEPS, shares, "right") + np.arange(STRUCTURE)[:, None] * (len(STEPS) + 1)
    length = np.minimum(np.log2(counts + 1).astype(int), 15) + STRUCTURE * (len(STEPS) + 1)
    keys, times = np.unique(row * WORD_FEATURES + (words % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    owner = np.concatenate([keys // WORD_FEATURES, np.tile(np.arange(rows), STRUCTURE + 1)])
    column = np.concatenate([keys % WORD_FEATURES, WORD_FEATURES + step.ravel(), WORD_FEATURES + length])
    value = np.concatenate([np.sqrt(times / counts[keys // WORD_FEATURES]), np.ones(rows * (STRUCTURE + 1))])
    order = np.argsort(owner, kind="stable")
    return column[order], value[order], np.searchsorted(owner[order], np.arange(rows))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 12, batch: int = 64,
        rate: float = 0.05, decay: float = 1e-4, seed: int = 3) -> Machine:
    """Logistic loss by AdaGrad over shuffled batches."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(FEATURES), rng.normal(0, 0.01, (FEATURES, FACTORS)))
    seen, seen_factors = np.full(FEATURES, 1e-3), np.full((FEATURES, FACTORS), 1e-3)
    for _ in range(rounds):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            chosen = order[at:at + batch]
            columns, values = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in chosen])
            starts = np.cumsum(sizes) - sizes
            miss = 1 / (1 + np.exp(-machine.raw(columns, values, starts))) - labels[chosen]
            each = np.repeat(miss, sizes) * values
            own = machine.factors[columns]
            total = np.repeat(np.add.reduceat(own * values[:, None], starts), sizes, axis=0)
            used, place = np.unique(columns, return_inverse=True)
            pull = np.bincount(place, each) / len(chosen) + decay * machine.weights[used]
            toward = each[:, None] * (total - own * values[:, None])
            pulls = (np.stack([np.bincount(place, toward[:, f]) for f in range(FACTORS)], axis=1) / len(chosen)
                     + decay * machine.factors[used])
            seen[used] += pull ** 2
            seen_factors[used] += pulls ** 2
            machine.weights[used] -= rate * pull / np.sqrt(seen[used])
            machine.factors[used] -= rate * pulls / np.sqrt(seen_factors[used])
            machine.bias -= rate * float(miss.mean())
    return machine


def labelled_examples(documents: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """doc_id, text and label of labelled documents in one partition; beyond ``max_examples``, of those
    with the smallest id hashes.

    The examples are chosen by id first, so only their texts leave the scan.  A document with
    several labels counts with their mean, and one with several texts with the first in order;
    rows without a label or an id don't count.
    """
    order = F.xxhash64(F.lit("fit"), "doc_id")
    chosen = (labels.filter("label is not null").groupBy("doc_id").agg(F.avg("label").alias("label"))
              .join(documents.select("doc_id"), "doc_id", "left_semi").orderBy(order, "doc_id").limit(max_examples))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
            .orderBy(order, "doc_id").coalesce(1))


def train(documents: DataFrame, labels: DataFrame, max_examples: int = 6000) -> Machine:
    """Fit on documents (doc_id, text) and labels (doc_id, label), as ``labelled_examples`` chooses them.

    The bounded sample is learnt from in one task, and only the machine returns.  Without any
    examples every text scores 0.5.
    """
    model = labelled_examples(documents, labels, max_examples).mapInArrow(
        _fit_rows, "bias double, weights binary, factors binary").collect()
    if not model:
        return Machine(0.0, np.zeros(FEATURES), np.zeros((FEATURES, FACTORS)))
    return Machine(model[0].bias, np.frombuffer(model[0].weights), np.frombuffer(model[0].factors).reshape(FEATURES, FACTORS))


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in batches:
        labels += batch["label"].to_pylist()
        for _, data, offsets in slices(batch["text"]):
            columns, values, starts = features(data, offsets)
            rows += zip(np.split(columns, starts[1:]), np.split(values, starts[1:]))
    if rows:
        machine = fit(rows, np.array(labels))
        yield pa.RecordBatch.from_pylist([{"bias": machine.bias, "weights": machine.weights.tobytes(),
                                           "factors": machine.factors.tobytes()}])


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with score, the probability (0 to 1) that a text is of good quality.

    Only the text is looked at, whole; null, empty and blank texts are scored by their lack
    of words.  Repeated rows score alike, other columns stay as they are (one called score
    is replaced), and an empty table gives an empty result.
    """
    kept = docs.drop("score")
    return kept.mapInArrow(_scorer(machine), kept.withColumn("score", F.lit(0.5)).schema)


def _scorer(machine: Machine) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch["text"]):
                scores = 1 / (1 + np.exp(-machine.raw(*features(data, offsets))))
                part = batch.slice(first, len(scores))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*part.schema.names, "score"])
    return run
