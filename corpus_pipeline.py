"""From raw documents to packed training sequences, one written table per stage.

Stages take ``(spark, docs, data_dir)``; all but the last return the columns of
``documents``.  Rows with nulls, empty texts, repeated rows and further columns pass
through as each operator says; an empty table goes through all stages empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import quality, queries
from tollgate.llm.mixture import mix_sources
from tollgate.llm.near_duplicates import without_near_duplicates
from tollgate.llm.packing import pack_documents
from tollgate.llm.storage import unused_name
from tollgate.llm.tokens import tokenizer_definition
from tollgate.session import materialize
from tollgate.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    aside = unused_name(docs, "own_score")
    scored = quality.score(docs.withColumnRenamed("score", aside), queries.quality_model(spark, data_dir))
    return scored.filter(F.col("score") >= quality.ACCEPTED).drop("score").withColumnRenamed(aside, "score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and every document without a doc_id."""
    return without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and draw documents so that each source comes near its share of the words."""
    mixed = mix_sources(docs.withColumn("_row", F.struct(*docs.columns)), carried=["_row"])
    return (mixed.filter("epochs > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("_copy"))
            .select("_row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_definition("word_bpe_49k.json"), end_id=1)


STAGES = [("quality", keep_good_text), ("near duplicates", drop_near_duplicates), ("mixing", mix_to_weights),
          ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each but the last is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
