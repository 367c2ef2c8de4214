"""Toxic texts by a support vector machine with a subsequence string kernel.

Two strings are alike by the runs of four characters that both hold.  Between two of the
characters one other may stand, which makes the run count less, so an insult is still known
with a letter put into it.  Signs between letters and spaces between single letters are no
characters at all.  A-Z count as a-z, white space as a space.

Texts are judged by their sentences, cut after six words at most.  Labels are known per text
only, so training starts with the words that set toxic texts apart.  These are the landmarks of
a Nyström approximation: a sentence is described by its kernel values with them.  A linear
machine learns from the worst sentences of toxic texts and the worst ones of all others, and
chooses both anew after each round.  As the kernel is a sum over runs, the machine comes
down to one weight per run, and a text is scored in time linear in its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.quality import labelled_examples
from tollgate.llm.words import slices

SENTENCE_WORDS = 6
LANDMARKS = 1000
CODE_BITS = 18
KEPT = 0.7
TOXIC = 0.3
PATTERNS = [(np.cumsum(steps).tolist(), KEPT ** (sum(steps) - 3)) for steps in product((1, 2), repeat=3)]
LONGEST = 6
BLOCK = 1 << 15

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.array([chr(c).isalnum() or c > 127 for c in range(256)])
_PLACES = np.random.default_rng(11).integers(0, 1 << 32, (4, 256), dtype=np.uint32)
_PLACES[:, 65:91] = _PLACES[:, 97:123]
_PLACES[:, _WHITE] = _PLACES[:, [32]]
_SPREAD = np.uint32(0x9E3779B1)


@dataclass
class Machine:
    """Weights of the runs that any landmark has, and the curve from a text's value to a probability."""

    runs: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << CODE_BITS, np.float32)
        table[self.runs] = self.weights
        return table

    def probability(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * values + self.offset, -50, 50)))


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as the kernel reads them, their offsets, and where each byte was in ``data``.

    Signs between two letters and spaces between single letters are left out.  Texts are parted by
    spaces, so that no run reaches into the next one.
    """
    sizes = np.diff(offsets)
    gaps = (np.arange(len(offsets)) + 1) * LONGEST
    out = np.full(len(data) + gaps[-1] + LONGEST, 32, np.uint8)
    place = np.arange(len(data)) + np.repeat(gaps[:-1], sizes)
    out[place] = data
    origin = np.zeros(len(out), np.int64)
    origin[place] = np.arange(len(data))
    letter, white = _LETTER[out], _WHITE[out]
    kept = np.ones(len(out), bool)
    kept[1:-1] = letter[1:-1] | white[1:-1] | ~(letter[:-2] & letter[2:])
    kept[2:-2] &= ~(white[:-4] & letter[1:-3] & white[2:-2] & letter[3:-1] & white[4:])
    return out[kept], np.concatenate([[0], np.cumsum(kept)])[offsets + gaps], origin[kept]


def sentences(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of each sentence with the space before it, and the number of the first one of each text."""
    inside = ~_WHITE[data]
    first = np.flatnonzero(inside[1:] & ~inside[:-1])
    last = np.flatnonzero(inside[:-1] & ~inside[1:])
    stops = np.isin(data[last], [33, 46, 63])
    new = np.ones(len(first), bool)
    new[1:] = stops[:-1]
    opened = np.searchsorted(first, starts[:-1] - 1)
    new[opened[opened < len(first)]] = True
    opening = np.maximum.accumulate(np.where(new, np.arange(len(first)), 0))
    new = (np.arange(len(first)) - opening) % SENTENCE_WORDS == 0
    at = np.flatnonzero(new)
    ends = last[np.append(at[1:], len(first))[:len(at)] - 1] + 1
    return first[at], ends, np.searchsorted(first[at], starts - 1)


def codes(data: np.ndarray, at: np.ndarray | slice, size: int) -> Iterator[tuple[np.ndarray, float]]:
    """The runs that start at given bytes, as numbers, and what one counts; once for each pattern of gaps."""
    for steps, weight in PATTERNS:
        total = _PLACES[0][data[at]]
        for place, step in zip(_PLACES[1:], steps):
            total = total + place[data[slice(at.start + step, at.start + step + size) if isinstance(at, slice) else at + step]]
        yield (total * _SPREAD) >> np.uint32(32 - CODE_BITS), weight


def running_values(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """What all runs that start before each byte weigh together."""
    values = np.zeros(len(data), np.float32)
    end = len(data) - LONGEST
    for start in range(0, end, BLOCK):
        size = min(BLOCK, end - start)
        parts = [place[data[start:start + size + LONGEST]] for place in _PLACES]
        block = values[start + 1:start + 1 + size]
        for (a, b, c), weight in PATTERNS:
            total = parts[0][:size] + parts[1][a:a + size]
            total += parts[2][b:b + size]
            total += parts[3][c:c + size]
            total *= _SPREAD
            total >>= np.uint32(32 - CODE_BITS)
            block += table[total] * np.float32(weight)
    return np.cumsum(values, dtype=np.float64)


def worst_sentences(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value of the worst sentence of each text, and where it starts and ends there; -inf without words."""
    buffer, starts, origin = letters(data, offsets)
    first, end, of_text = sentences(buffer, starts)
    values, rows = np.full(len(starts) - 1, -np.inf), np.flatnonzero(np.diff(of_text))
    begin, stop = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    if len(rows):
        before = running_values(buffer, table)
        each = before[end] - before[first]
        values[rows] = np.maximum.reduceat(each, of_text[rows])
        owner = np.repeat(np.arange(len(values)), np.diff(of_text))
        hits = np.flatnonzero(each == values[owner])
        row, at = np.unique(owner[hits], return_index=True)
        begin[row], stop[row] = origin[first[hits[at]] + 1] - offsets[row], origin[end[hits[at]] - 1] + 1 - offsets[row]
    return values, begin, stop


def landmarks(texts: list[str], toxic: np.ndarray, most: int = LANDMARKS) -> dict[str, float]:
    """Words and how far they set toxic texts apart: two thirds from toxic texts, the rest frequent ones of others."""
    found, clean = Counter(), Counter()
    for text, label in zip(texts, toxic):
        (found if label else clean).update({word.strip(".,;:!?|\"'()").lower() for word in text.split()})
    n, others = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    telling = {word: count / n * np.log((count / n) / ((clean[word] + 0.5) / others))
               for word, count in found.items() if 1 < len(word) <= 40 and count > 1}
    ordered = sorted(telling, key=lambda word: (-telling[word], word))[:most * 2 // 3]
    frequent = sorted((word for word in clean if 1 < len(word) <= 40), key=lambda word: (-clean[word], word))[:most // 3]
    return {word: max(telling.get(word, 0.0), 0.0) for word in dict.fromkeys(ordered + frequent)}


class Nystroem:
    """Kernel values with landmarks, turned so that their inner products approximate the kernel."""

    def __init__(self, words: list[str]) -> None:
        data, starts, _ = letters(*_joined(words))
        spans = [np.arange(a - 1, b) for a, b in zip(starts[:-1], starts[1:] - LONGEST)]
        at, owner = np.concatenate(spans), np.repeat(np.arange(len(words)), [len(s) for s in spans])
        found = [(code, np.full(len(at), weight)) for code, weight in codes(data, at, len(at))]
        self.runs, place = np.unique(np.concatenate([code for code, _ in found]), return_inverse=True)
        self.shares = np.zeros((len(self.runs), len(words)), np.float32)
        np.add.at(self.shares, (place, np.tile(owner, len(found))), np.concatenate([weight for _, weight in found]))
        self.kernel = (self.shares.T @ self.shares).astype(float)
        size, turn = np.linalg.eigh(self.kernel)
        kept = size > 1e-6 * size.max()
        self.turn = turn[:, kept] / np.sqrt(size[kept])
        self.place = np.full(1 << CODE_BITS, -1, np.int32)
        self.place[self.runs] = np.arange(len(self.runs))

    def describe(self, data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One row per string of the data, given by its first and end byte."""
        out = np.zeros((len(first), self.shares.shape[1]), np.float32)
        for row, (a, b) in enumerate(zip(first.tolist(), end.tolist())):
            for code, weight in codes(data, slice(a, b), b - a):
                known = self.place[code]
                out[row] += self.shares[known[known >= 0]].sum(axis=0) * np.float32(weight)
        return out @ self.turn


def separate(rows: np.ndarray, positive: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Linear machine of least squared hinge loss by Newton steps; both classes weigh the same.  Last comes the bias."""
    rows, sign = np.hstack([rows, np.ones((len(rows), 1))]), np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())) * len(rows)
    damped = np.diag([penalty * len(rows)] * (rows.shape[1] - 1) + [1e-3])
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        near = sign * (rows @ weights) < 1
        scaled = rows[near] * share[near, None]
        step = np.linalg.solve(damped + scaled.T @ rows[near], scaled.T @ sign[near])
        if np.allclose(step, weights, atol=1e-6):
            break
        weights = step
    return weights


def calibrated(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels, drawn a little to the middle (Platt)."""
    n, others = toxic.sum(), (~toxic).sum()
    aim, curve = np.where(toxic, (n + 1) / (n + 2), 1 / (others + 2)), np.array([1.0, 0.0])
    points = np.stack([values, np.ones(len(values))], axis=1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ curve, -50, 50)))
        pull, bend = points.T @ (chance - aim), (points * (chance * (1 - chance))[:, None]).T @ points
        step = np.linalg.solve(bend + 1e-3 * np.eye(2), pull)
        curve = curve - step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return float(curve[0]), float(curve[1])


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 3, of_toxic: int = 3, of_clean: int = 2) -> Machine:
    """Learn from whole texts and their labels.

    The worst sentence of a toxic text is always an example of toxicity, and the next ones are if the
    machine of the round before calls them toxic.  Sentences of clean texts once chosen stay examples.
    """
    words = landmarks(texts, toxic)
    if not words or toxic.all() or not toxic.any():
        return Machine(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0, 4.0 if len(toxic) and toxic.all() else -4.0)
    space = Nystroem(list(words))
    data, first, end, of_text = _read(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(of_text))
    table = np.zeros(1 << CODE_BITS, np.float32)
    norm = np.sqrt(np.diag(space.kernel))
    table[space.runs] = space.shares @ (np.array(list(words.values())) / np.maximum(norm, 1e-9))
    described: dict[int, np.ndarray] = {}
    clean: set[int] = set()
    limit = np.inf
    for _ in range(rounds):
        before = running_values(data, table)
        values = before[end] - before[first]
        order = np.lexsort((-values, owner))
        rank = np.arange(len(order)) - of_text[owner[order]]
        bad = order[((rank == 0) | (rank < of_toxic) & (values[order] > limit)) & toxic[owner[order]]]
        clean.update(order[(rank < of_clean) & ~toxic[owner[order]]].tolist())
        chosen = np.concatenate([bad, np.array(sorted(clean), np.int64)])
        new = np.array([i for i in chosen.tolist() if i not in described], np.int64)
        described.update(zip(new.tolist(), space.describe(data, first[new], end[new])))
        weights = separate(np.stack([described[i] for i in chosen.tolist()]), np.arange(len(chosen)) < len(bad))
        table[space.runs], limit = space.shares @ (space.turn @ weights[:-1]), -weights[-1]
    before = running_values(data, table)
    worded = np.flatnonzero(np.diff(of_text))
    values = np.maximum.reduceat(before[end] - before[first], of_text[worded])
    return Machine(space.runs.astype(np.int64), table[space.runs], *calibrated(values, toxic[worded]))


def _read(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as the kernel reads them and their sentences, put together from slices of bounded size."""
    parts, firsts, ends, of_text = [], [], [], [np.zeros(1, np.int64)]
    size = count = 0
    for _, data, offsets in slices(pa.array(texts, pa.large_string())):
        part, starts, _ = letters(data, offsets)
        first, end, own = sentences(part, starts)
        parts.append(part)
        firsts.append(first + size)
        ends.append(end + size)
        of_text.append(own[1:] + count)
        size, count = size + len(part), count + len(first)
    return np.concatenate(parts), np.concatenate(firsts), np.concatenate(ends), np.concatenate(of_text)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [text.encode() for text in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def train(documents: DataFrame, labels: DataFrame, max_examples: int = 6000) -> Machine:
    """Fit on documents (doc_id, text) and labels (doc_id, label: 1 is toxic), as ``labelled_examples`` chooses them.

    Only the machine comes back to the driver.  Without toxic or without clean examples no text stands out.
    """
    model = labelled_examples(documents, labels, max_examples).mapInArrow(
        _fit_rows, "runs binary, weights binary, slope double, offset double").collect()
    if not model:
        return Machine(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0, -4.0)
    return Machine(np.frombuffer(model[0].runs, np.int64), np.frombuffer(model[0].weights, np.float32),
                   model[0].slope, model[0].offset)


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += [text or "" for text in batch["text"].to_pylist()]
        labels += batch["label"].to_pylist()
    if texts:
        machine = fit(texts, np.array(labels) >= 0.5)
        yield pa.RecordBatch.from_pylist([{"runs": machine.runs.tobytes(), "weights": machine.weights.tobytes(),
                                           "slope": machine.slope, "offset": machine.offset}])


def with_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with toxicity, the probability (0 to 1) that the text is toxic, and worst_part, its worst sentence.

    Only ``text`` is looked at, whole.  Null, empty and blank texts have toxicity 0 and no worst part.
    Repeated rows score alike, other columns stay as they are (those called toxicity or worst_part
    are replaced), and an empty table gives an empty result.
    """
    kept = docs.drop("toxicity", "worst_part")
    schema = kept.withColumns({"toxicity": F.lit(0.5), "worst_part": F.lit(None).cast("string")}).schema
    return kept.mapInArrow(_scorer(machine), schema)


def _scorer(machine: Machine) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = machine.table()
        for batch in batches:
            for first, data, offsets in slices(batch["text"]):
                values, begin, stop = worst_sentences(data, offsets, table)
                worded = values > -np.inf
                scores = np.where(worded, machine.probability(np.where(worded, values, 0)), 0.0)
                parts = [bytes(data[a:b]).decode() if b else None
                         for a, b in zip((offsets[:-1] + begin).tolist(), np.where(worded, offsets[:-1] + stop, 0).tolist())]
                part = batch.slice(first, len(scores))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores), pa.array(parts, pa.string())],
                                                 names=[*part.schema.names, "toxicity", "worst_part"])
    return run
