"""Hard negatives for contrastive training: other labels' vectors that score close to a positive.

Vectors are dealt into shards of bounded size, and a task packs the R-tree of one shard: sorted by
one component after the other and cut into equal slabs, down to leaves.  A node's bounding box
gives an interval for the inner product of an anchor with any vector in it, one component at a
time.  Each anchor goes through the nodes from the highest possible score down.  Nodes outside
all its score windows, or strictly below the k-th score found in each, are left out.

Anchors are read from files in the shared folder, a block at a time, so they are neither
copied for every shard nor held in memory together.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.storage import resolve
from tollgate.session import materialize

SHARD_VECTORS, LEAF_VECTORS, FANOUT, BLOCK_ANCHORS = 16384, 128, 8, 1024
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Both tables have vec_id, label and vector (whole numbers).  A score is the inner product with the
    anchor; higher ones come first, equal ones by smaller vec_id.  An anchor's positives are its
    first ``positives`` other vectors of the same label.  For each of them come the first ``negatives``
    vectors of other labels that score at least ``least_percent`` of it and no more than it.  There are fewer
    where fewer exist, and none for a negative positive score.

    Rows without an id, label or vector take no part, equal rows count once, and of
    anchors with the same id only the one with the smallest vector counts.  Shorter vectors count as filled up with
    zeros, scores must fit into 64 bits, further columns are ignored, and empty tables give
    an empty result.
    """
    whole = lambda df: df.select("vec_id", "label", "vector").filter("vec_id is not null and label is not null and vector is not null")
    points = materialize(whole(vectors).distinct(), "vectors")
    shards = max(1, math.ceil(points.count() / SHARD_VECTORS))
    dealt = points.repartition(shards, F.xxhash64("vec_id", "vector"))
    asked = materialize(whole(anchors).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row"))
                        .select(F.col("vec_id").alias("anchor_id"), "row.label", "row.vector"), "anchors")
    found = dealt.mapInArrow(_searcher(asked.inputFiles(), positives), FOUND)
    first = lambda keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    near = found.withColumn("rank", first(["anchor_id"])).filter(F.col("rank") <= positives)
    windows = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    paired = materialize(asked.join(windows, "anchor_id"), "anchors-with-positives")
    return (dealt.mapInArrow(_searcher(paired.inputFiles(), negatives, least_percent), FOUND)
            .withColumn("rank", first(["anchor_id", "positive_id"])).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


class RTree:
    """Boxes of whole numbers around equally many points, packed level by level; level 0 has the leaves."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        spread = np.argsort(-points.astype(float).std(axis=0), kind="stable")
        order = np.concatenate(list(_tiles(points, np.arange(len(points)), spread)))
        self.points, self.ids, self.labels = points[order], ids[order], labels[order]
        starts = np.arange(0, len(points), LEAF_VECTORS)
        low, high = np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)
        self.levels = [(low.astype(float), high.astype(float))]
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low.astype(float), high.astype(float)))

    def bounds(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Lowest and highest inner product of each vector with any point of each box, a little widened for rounding."""
        up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
        out = []
        for low, high in self.levels:
            slack = 1e-12 * (np.abs(vectors).astype(float) @ np.maximum(np.abs(low), np.abs(high)).T) + 1e-9
            out.append((up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack))
        return out


def _tiles(points: np.ndarray, own: np.ndarray, spread: np.ndarray, depth: int = 0) -> Iterator[np.ndarray]:
    """Leaf after leaf: sort by a component, cut into slabs of whole leaves, go on with the next component."""
    leaves = math.ceil(len(own) / LEAF_VECTORS)
    if leaves <= 1 or depth == len(spread):
        yield own
        return
    own = own[np.argsort(points[own, spread[depth]], kind="stable")]
    slabs = math.ceil(leaves ** (1 / (len(spread) - depth)) - 1e-9)
    size = math.ceil(leaves / slabs) * LEAF_VECTORS
    for start in range(0, len(own), size):
        yield from _tiles(points, own[start:start + size], spread, depth + 1)


class ScoreWindow:
    """The k best results with a score from ``least`` to ``most``, as (-score, id)."""

    def __init__(self, positive_id: int | None, least: float, most: float, k: int) -> None:
        self.positive_id, self.least, self.most, self.k = positive_id, least, most, k
        self.best: list[tuple[int, int]] = []

    def floor(self) -> float:
        """No lower score is of use any more."""
        return self.least if len(self.best) < self.k else max(self.least, -self.best[-1][0])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        new = np.flatnonzero((scores >= self.floor()) & (scores <= self.most))
        if len(new):
            self.best = heapq.nsmallest(self.k, self.best + list(zip((-scores[new]).tolist(), ids[new].tolist())))


def search(tree: RTree, vector: np.ndarray, bounds: list[tuple[np.ndarray, np.ndarray]],
           windows: list[ScoreWindow], wanted: Callable[[slice], np.ndarray]) -> int:
    """Fill the windows with the points that ``wanted`` allows; returns how many leaves were read."""
    top, read = len(tree.levels) - 1, 0
    queue = [(-bounds[top][1][0], top, 0)]
    while queue:
        highest, level, node = heapq.heappop(queue)
        lowest = bounds[level][0][node]
        if all(w.floor() > -highest for w in windows):
            break
        if not any(w.floor() <= -highest and lowest <= w.most for w in windows):
            continue
        if level:
            for child in range(node * FANOUT, min((node + 1) * FANOUT, len(tree.levels[level - 1][0]))):
                heapq.heappush(queue, (-bounds[level - 1][1][child], level - 1, child))
            continue
        leaf = slice(node * LEAF_VECTORS, (node + 1) * LEAF_VECTORS)
        allowed, read = wanted(leaf), read + 1
        scores, ids = (tree.points[leaf] @ vector)[allowed], tree.ids[leaf][allowed]
        for window in windows:
            window.add(scores, ids)
    return read


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Rows of whole numbers, filled up with zeros to the longest or to ``width``."""
    rows = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def _searcher(files: list[str], k: int, least_percent: int | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Take all anchors in the files through the shard: for their positives, or for negatives near those."""
    def windows(row: dict) -> list[ScoreWindow]:
        if least_percent is None:
            return [ScoreWindow(None, -math.inf, math.inf, k)]
        return [ScoreWindow(p["id"], -(-least_percent * p["score"] // 100), p["score"], k) for p in row["positives"]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        shard = pa.Table.from_batches(held)
        tree = RTree(_matrix(shard["vector"]), shard["vec_id"].to_numpy(), shard["label"].to_numpy())
        for block in _blocks(files):
            asked = _matrix(block["vector"], tree.points.shape[1])[:, :tree.points.shape[1]]
            bounds, found = tree.bounds(asked), []
            for i, row in enumerate(block.drop_columns("vector").to_pylist()):
                same, mine, asked_for = row["label"], row["anchor_id"], windows(row)
                allowed = ((lambda leaf: (tree.labels[leaf] == same) & (tree.ids[leaf] != mine)) if least_percent is None
                           else (lambda leaf: tree.labels[leaf] != same))
                search(tree, asked[i], [(low[i], high[i]) for low, high in bounds], asked_for, allowed)
                found += [(mine, w.positive_id, None if least_percent is None else w.most, vec_id, -score)
                          for w in asked_for for score, vec_id in w.best]
            names = [column.split()[0] for column in FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in found], pa.int64()) for c in range(len(names))], names=names)
    return run


def _blocks(files: list[str]) -> Iterator[pa.Table]:
    for uri in files:
        system, path = resolve(uri)
        with system.open_input_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(BLOCK_ANCHORS):
                yield pa.Table.from_batches([batch])
