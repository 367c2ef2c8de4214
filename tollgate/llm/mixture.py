"""Mixing document sources to target weights, in Spark expressions only.

Targets: the budget is dealt to the sources by weight; no source gets more than
``max_epochs`` times its own size, and what it can't take goes to the others by weight.

Selection: every source is taken whole as often as its target allows; the rest of its
target is drawn by Efraimidis-Spirakis sampling.  Each document gets the key
-ln(u) / quality with u from a hash of its id, and documents are taken by ascending key
until their words reach the rest.  Keys are summed up in buckets of a few thousand
documents, so only the one bucket in which a source's budget ends is ever sorted.  There
the gap that is left goes to the document whose size comes nearest to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import materialize

BUCKET_DOCUMENTS = 4096
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def prose_share(text: Column, words: Column) -> Column:
    """A quality weight from 0.5 to 1: how many of the words are plain letters with at most a full stop or comma."""
    plain = F.regexp_count(text, F.lit(r"(?<!\S)\p{L}+[.,]?(?!\S)"))
    return F.coalesce(0.5 + 0.5 * plain / F.nullif(words, F.lit(0)), F.lit(0.5))


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = 1.5,
                max_epochs: int = 2, seed: int = 17, carried: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, epochs, taken.

    Sizes are in words.  Sources in code point order, null last, take ``weights`` in turn,
    again and again, and share ``share`` times all words.  ``epochs`` is how often the
    document is in the mix and ``taken`` its words there.  A source's total differs from
    its target by less than a document.  Documents without words are in the mix as
    often as their source is taken whole.  A document's draw depends on its id and seed
    alone; rows repeating an id are drawn alike.  Columns named in ``carried`` are added to the
    result, further ones are ignored, and an empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", "text", *carried).withColumn("size", word_count(F.col("text")))
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    keyed = materialize(sized.select("doc_id", "source", "size", *carried, (
        -F.log(unit) / prose_share(F.col("text"), F.col("size"))).alias("key")), "keyed")
    sources = source_targets(keyed, weights, share, max_epochs)
    known = keyed.join(F.broadcast(sources).withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # exp(-key) is uniform for quality 1 and at most its square root is for the least quality
    bucketed = known.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * F.col("buckets")).cast("long"))
    through = (bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
               .withColumn("through", F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))))
    ends = (through.filter("through > rest").groupBy("source")
            .agg(F.min(F.struct("bucket", (F.col("through") - F.col("words")).alias("before"))).alias("end"))
            .select(F.col("source").alias("_source"), "end.*").withColumnRenamed("bucket", "end_bucket"))
    placed = bucketed.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    last = F.coalesce(F.col("bucket") == F.col("end_bucket"), F.lit(False))
    at_end, order = Window.partitionBy("source"), ("key", "doc_id", "size")
    running = F.sum("size").over(at_end.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    gap = F.col("rest") - F.coalesce(F.max(F.when(F.col("fits"), F.col("through"))).over(at_end), F.col("before"))
    cut = (placed.filter(last).withColumn("through", F.col("before") + running)
           .withColumn("fits", F.col("through") <= F.col("rest")).withColumn("gap", gap)
           .withColumn("miss", F.when(~F.col("fits"), F.abs(F.col("size") - F.col("gap"))))
           .withColumn("nearest", F.row_number().over(at_end.orderBy(F.col("miss").asc_nulls_last(), *order)) == 1)
           .withColumn("drawn", F.col("fits") | (F.col("nearest") & (F.col("miss") < F.col("gap")))))
    whole = placed.filter(~last).withColumn("drawn", F.coalesce(F.col("bucket") < F.col("end_bucket"), F.lit(False)))
    epochs = F.col("rounds") + (F.col("drawn") & (F.col("size") > 0)).cast("long")
    return cut.select(*whole.columns).union(whole).select("doc_id", "source", "size", "source_size", "target", epochs.alias("epochs"),
                                         (F.col("size") * epochs).alias("taken"), *carried)


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """One row per source: source_size, target, rounds (whole passes), rest (words to draw), buckets.

    A source is full when the words that a unit of weight gets, with all sources that fill
    up earlier at their limits, would lift it over its own limit.
    """
    every = Window.partitionBy()
    earlier = Window.orderBy("fills_at", "turn").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") - 1) % len(weights))
    left = lambda limits, taken: ((F.col("budget") - F.coalesce(limits, F.lit(0.0)))
                                  / (F.sum("weight").over(every) - F.coalesce(taken, F.lit(0.0))))
    full = F.when(F.col("full"), 1.0).otherwise(0.0)
    dealt = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
             .withColumn("turn", turn).withColumn("weight", weight)
             .withColumn("limit", F.col("source_size") * float(max_epochs))
             .withColumn("fills_at", F.col("limit") / F.col("weight"))
             .withColumn("budget", F.sum("source_size").over(every) * share)
             .withColumn("full", left(F.sum("limit").over(earlier), F.sum("weight").over(earlier)) >= F.col("fills_at"))
             .withColumn("unit", F.when(~F.col("full"), left(F.sum(F.col("limit") * full).over(every),
                                                             F.sum(F.col("weight") * full).over(every))))
             .withColumn("target", F.when(F.col("full"), F.col("limit"))
                         .otherwise(F.least("limit", F.col("unit") * F.col("weight")))))
    rounds = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    return dealt.select("source", "source_size", "target", rounds.alias("rounds"),
                        (F.col("target") - rounds * F.col("source_size")).alias("rest"),
                        F.ceil(F.col("documents") / BUCKET_DOCUMENTS).alias("buckets"))
