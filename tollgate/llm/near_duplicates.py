"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

1. Every text becomes its set of distinct five-word shingles.  Under each of 144 hash
   permutations both the smallest and the largest value of the set are kept, so 144
   evaluations give 288 values.  They are cut into 48 bands of six values.
2. Documents with equal sets are one class from here on, however many they are.
3. All classes that share a band are compared by sketches of one bit per value, in blocks
   of bounded size.  Those whose estimated similarity is at least a half are tied; what
   hangs together is a family.  No class stands in for others here: two near duplicates may
   both be unlike any third class of their band, or one of them only.
4. Inside a family all classes are compared exactly, in blocks of bounded size; links are
   pairs with a Jaccard similarity of at least 0.75.
5. Connected components of the links are the groups.

Two sets of similarity 0.75 share no band with probability (1 - 0.75^6)^48 < 0.0001, and
step 4 also finds them when only some third class ties them together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.llm.storage import unused_name
from tollgate.llm.words import mix, shingle_sets, slices
from tollgate.session import materialize

BANDS, BAND_VALUES = 48, 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
TIE_SIMILARITY = 0.5
BLOCK_CLASSES = 512
MIN_PERCENT = 75

_rng = np.random.default_rng(75)
_FACTOR = _rng.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(1, 1 << 63, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words are runs of non-space characters with A-Z lower-cased.  A text of one to four
    words has its whole sequence as its only shingle.  component_id is the smallest
    doc_id that can be reached over links, and kept marks the document carrying it.  Null,
    empty and blank texts have no shingles and are linked with nothing.  Rows that repeat
    a doc_id are judged by their own text; a row without one is never linked.  Further
    columns are ignored, and an empty table gives an empty result.
    """
    return _judged(docs, id_col, text_col).drop("text_hash")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, less those that repeat both id and text.

    All rows without an id stay, and so do rows with different texts under one kept id.
    """
    kept = (_judged(docs, id_col, text_col).filter("kept and doc_id is not null")
            .select(F.col("doc_id").alias("_kept"), F.col("text_hash").alias("_kept_text")).distinct())
    mark = unused_name(docs, "text_hash")
    hashed = docs.withColumn(mark, F.xxhash64(F.col(text_col).cast("string")))
    named = hashed.join(kept, (hashed[id_col].cast("long") == kept["_kept"]) & (hashed[mark] == kept["_kept_text"]), "left_semi")
    return named.dropDuplicates([id_col, mark]).drop(mark).union(docs.filter(F.col(id_col).cast("long").isNull()))


def _judged(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The result of ``near_duplicates`` with a hash of each row's text.

    A class of equal sets is known by a hash of its set, not by a doc_id, since different texts may share one.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    hashed = materialize(texts.mapInArrow(
        _hash_documents, "doc_id long, text_hash long, n_shingles long, set_key binary, sketch binary, bands array<long>"), "hashed")
    classes = materialize(
        hashed.filter("set_key is not null and doc_id is not null").groupBy("set_key").agg(
            F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
        .select("set_key", F.xxhash64("set_key").alias("member"), "first.*", "sketch", "bands"), "classes")
    families = connected_components(_ties(classes), "hub", "member")
    groups = connected_components(_links(families, classes, texts), "member", "root").withColumnRenamed("node", "member")
    least = classes.join(groups, "member").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = (classes.select("set_key", "member", "doc_id").join(groups.join(least, "root"), "member", "left")
             .select("set_key", F.coalesce("component_id", "doc_id").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (hashed.select("doc_id", "text_hash", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "text_hash", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _ties(classes: DataFrame) -> DataFrame:
    """(hub, member) of classes that share a band and hang together there by similar sketches."""
    banded = classes.select("member", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    sketched = banded.join(shared, "band").join(classes.select("member", "sketch"), "member")
    return (_in_blocks(sketched, "band", "member").select("member", "sketch", "pair")
            .repartition("pair").sortWithinPartitions("pair", "member")
            .mapInArrow(_by_pair(_tied), "member long, hub long").distinct())


def _in_blocks(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Each row once for every ``pair`` of blocks in which it is compared with others of its group.

    ``n`` is the size of the group.  A group of more than one block is compared block against
    block, so that each task holds two blocks at most.
    """
    blocks = F.ceil(F.col("n") / BLOCK_CLASSES).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    return (rows.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(others))
            .withColumn("pair", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))))


def _links(families: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """(member, root): classes of a family that hang together by confirmed links within a block.

    The join with the texts keeps one of each family member; hashing the members' side, which
    has no texts, spares it a sort of all texts.
    """
    members = (families.join(families.groupBy("root").agg(F.count(F.lit(1)).alias("n")), "root").withColumnRenamed("node", "member")
               .join(classes.select("member", "doc_id", "text_hash"), "member"))
    theirs = texts.join(members.hint("shuffle_hash"), ["doc_id", "text_hash"])
    return (_in_blocks(theirs, "root", "member").select("member", "text", "pair")
            .repartition("pair").sortWithinPartitions("pair", "member")
            .mapInArrow(_by_pair(_confirmed), "member long, root long"))


def _hash_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in slices(batch["text"]):
            sets = shingle_sets(data, offsets)
            sizes = np.array([len(s) for s in sets], np.int64)
            filled = np.flatnonzero(sizes)
            keys: list = [None] * len(sets)
            sketches: list = [None] * len(sets)
            bands = np.zeros((0, BANDS), np.int64)
            if len(filled):
                low, high = _min_max(np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled])
                values = np.concatenate([low, high]).T
                bands = _band_keys(values)
                for i, row in zip(filled.tolist(), np.packbits((values & np.uint64(1)).astype(np.uint8), axis=1)):
                    keys[i], sketches[i] = hashlib.md5(sets[i].tobytes()).digest(), row.tobytes()
            ends = np.concatenate([[0], np.cumsum(sizes > 0) * BANDS]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, len(sets)), batch["text_hash"].slice(first, len(sets)), pa.array(sizes), pa.array(keys, pa.binary()),
                 pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "sketch", "bands"])


def _min_max(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value of every set under each permutation, one row per permutation."""
    low = np.empty((PERMUTATIONS, len(starts)), np.uint64)
    high = np.empty_like(low)
    for k, factor in enumerate(_FACTOR):
        values = shingles * factor
        values ^= values >> np.uint64(32)
        low[k], high[k] = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
    return low, high


def _band_keys(values: np.ndarray) -> np.ndarray:
    folded = (values.reshape(len(values), BANDS, BAND_VALUES) * _PLACE).sum(axis=2, dtype=np.uint64)
    return mix(folded + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _by_pair(compare: Callable[[pa.Table], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Call ``compare`` on whole pairs of blocks; rows arrive sorted by pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            pairs = batch["pair"].to_numpy()
            if (held[0]["pair"][0].as_py() if held else pairs[0]) != pairs[-1]:
                cut = int(np.searchsorted(pairs, pairs[-1]))
                yield from compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield from compare(pa.Table.from_batches(held))
    return run


def _pair_cuts(table: pa.Table) -> Iterator[tuple[int, int]]:
    """First row and end of each pair of blocks that has several rows."""
    pairs = table["pair"].to_numpy()
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(pairs)) + 1, [len(pairs)]])
    several = np.flatnonzero(np.diff(cuts) > 1)
    return zip(cuts[several].tolist(), cuts[several + 1].tolist())


def _tied(table: pa.Table) -> Iterator[pa.RecordBatch]:
    ids = table["member"].to_numpy()
    bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
    first = np.arange(len(ids))
    for start, end in _pair_cuts(table):
        signs = np.unpackbits(bits[start:end], axis=1).astype(np.float32) * 2 - 1
        if end - start == 2:
            first[start + 1] -= signs[0] @ signs[1] >= TIE_SIMILARITY * signs.shape[1]
        else:
            first[start:end] = start + first_reached(signs @ signs.T >= TIE_SIMILARITY * signs.shape[1])
    own = np.flatnonzero(ids[first] != ids)
    yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[first[own]])], names=["member", "hub"])


def _confirmed(table: pa.Table) -> Iterator[pa.RecordBatch]:
    sets = [s for _, data, offsets in slices(table["text"]) for s in shingle_sets(data, offsets)]
    ids, first = table["member"].to_numpy(), np.arange(table.num_rows)
    for start, end in _pair_cuts(table):
        first[start:end] = start + linked_groups(sets[start:end])
    own = np.flatnonzero(first != np.arange(len(ids)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[first[own]])], names=["member", "root"])


def linked_groups(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """For each set the first one that it can reach over links of enough similarity."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(n), sizes), count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int((count > 1).sum()), columns):
        a, b = np.searchsorted(column, [first, first + columns])
        holds = np.zeros((n, columns if b < len(column) else int(column[-1]) - first + 1), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    linked = 100 * common >= MIN_PERCENT * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    return first_reached(linked)


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row the first one that it can reach; ``linked`` is symmetric and true on its diagonal."""
    n = len(linked)
    group = np.arange(n)
    while True:
        nearer = np.where(linked, group, n).min(axis=1)
        nearer = nearer[nearer]
        if (nearer == group).all():
            return group
        group = nearer
