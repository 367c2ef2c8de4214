"""Exact top-k search by inner product with ball trees and branch and bound.

Vectors are dealt into shards of bounded size, queries into blocks.  A task builds the ball
tree of one shard and takes one block through it: nodes are visited by their upper bound
q.c + |q|r on the inner product and left out for every query whose k-th score they can't
reach.  The first shard is searched first; its k-th scores are shared with all others, so
those start with a bound that already excludes most nodes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import materialize

SHARD_VECTORS, BLOCK_QUERIES, LEAF_VECTORS = 16384, 1024, 128
FOUND = "query_id long, vec_id long, score long"


def quantized(vector: Column, steps: int = 256) -> Column:
    """Components as whole numbers floor(steps * x); null for a vector with a missing or non-finite one."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k highest inner products of each query.

    Both tables have vec_id and vector (whole numbers); a query is never its own result.
    Equal scores go to the smaller vec_id.  Rows without an id or vector take no part;
    shorter vectors count as filled up with zeros.  Repeated rows are results of their own.
    Scores must fit into 64 bits.  Queries have fewer than k results only if there are
    fewer vectors, and empty tables give an empty result.
    """
    whole = lambda df: df.filter("vec_id is not null and vector is not null").select("vec_id", "vector")
    vectors, queries = materialize(whole(vectors), "vectors"), whole(queries)
    shards = max(1, math.ceil(vectors.count() / SHARD_VECTORS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    first = materialize(_search(dealt.filter("shard = 0"), asked.withColumn("least", F.lit(None).cast("long")),
                                range(1), blocks, k), "first-shard")
    found = first
    if shards > 1:
        least = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).filter(F.col("n") >= k)
        shared = asked.join(least.select(F.col("query_id").alias("vec_id"), "least"), "vec_id", "left")
        found = first.union(_search(dealt.filter("shard > 0"), shared, range(1, shards), blocks, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(vectors: DataFrame, queries: DataFrame, shards: range, blocks: int, k: int) -> DataFrame:
    """Take every block of queries through every shard, one pair of them in each task's memory."""
    left = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = queries.distinct().withColumn("shard", F.explode(F.sequence(F.lit(shards[0]), F.lit(shards[-1]))))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(_searcher(k), FOUND)


def _searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = ([], [], [])
        if vectors.num_rows and queries.num_rows:
            own = queries["vec_id"].to_numpy()
            ids, points, asked = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"]), _matrix(queries["vector"])
            width = max(points.shape[1], asked.shape[1])
            points, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (points, asked))
            block = Block(own, asked, queries["least"].to_pylist(), k)
            block.visit(Ball(points, ids, np.arange(len(ids))), np.arange(len(own)))
            row, column = np.nonzero(block.filled)
            found = own[row], block.ids[row, column], block.scores[row, column]
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])
    return search


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = vectors.combine_chunks()
    lengths, flat = rows.value_lengths().to_numpy(), rows.flatten().to_numpy()
    if (lengths == lengths[0]).all():
        return flat.reshape(len(rows), lengths[0])
    out = np.zeros((len(rows), lengths.max()), np.int64)
    out[np.arange(lengths.max()) < lengths[:, None]] = flat
    return out


class Ball:
    """A node of the tree: a centre, the radius around it, and two halves or a leaf's points."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, own: np.ndarray) -> None:
        inside = points[own].astype(float)
        self.centre = inside.mean(axis=0)
        away = np.linalg.norm(inside - self.centre, axis=1)
        self.radius = away.max()
        self.halves: list[Ball] = []
        if len(own) > LEAF_VECTORS and self.radius > 0:
            far = inside[away.argmax()]
            other = inside[np.linalg.norm(inside - far, axis=1).argmax()]
            order = np.argsort(inside @ (far - other), kind="stable")
            self.halves = [Ball(points, ids, own[half]) for half in np.array_split(order, 2)]
        else:
            self.points, self.ids = points[own], ids[own]


class Block:
    """The k best results so far of each query of a block."""

    def __init__(self, own: np.ndarray, asked: np.ndarray, least: list[int | None], k: int) -> None:
        self.own, self.asked, self.k = own, asked, k
        self.norm = np.linalg.norm(asked.astype(float), axis=1)
        lowest = np.iinfo(np.int64).min
        self.least = np.array([lowest if x is None else x for x in least], np.int64)
        self.scores = np.full((len(own), k), lowest)
        self.ids = np.full((len(own), k), np.iinfo(np.int64).max)
        self.filled = np.zeros((len(own), k), bool)

    def bound(self, ball: Ball, active: np.ndarray) -> np.ndarray:
        """No point of the ball has a higher score; a little is added for rounding."""
        reach = self.asked[active] @ ball.centre + self.norm[active] * ball.radius
        return reach + 1e-9 * self.norm[active] * (np.linalg.norm(ball.centre) + ball.radius) + 1e-9

    def visit(self, ball: Ball, active: np.ndarray) -> None:
        active = active[self.bound(ball, active) >= self.least[active]]
        if not len(active):
            return
        if ball.halves:
            for half in sorted(ball.halves, key=lambda b: -self.bound(b, active).sum()):
                self.visit(half, active)
            return
        exact = np.abs(self.asked).max(initial=0) * float(np.abs(ball.points).max(initial=0)) * max(1, ball.points.shape[1]) < 2 ** 53
        kind = float if exact else np.int64
        scores = (self.asked[active].astype(kind) @ ball.points.T.astype(kind)).astype(np.int64)
        useful = (scores >= self.least[active, None]) & (ball.ids != self.own[active, None])
        for row in np.flatnonzero(useful.any(axis=1)):
            at, new = active[row], np.flatnonzero(useful[row])
            old = self.filled[at]
            values = np.concatenate([self.scores[at][old], scores[row, new]])
            ids = np.concatenate([self.ids[at][old], ball.ids[new]])
            best = np.lexsort((ids, -values))[:self.k]
            self.scores[at, :len(best)], self.ids[at, :len(best)], self.filled[at, :len(best)] = values[best], ids[best], True
            if len(best) == self.k:
                self.least[at] = max(self.least[at], values[best[-1]])
