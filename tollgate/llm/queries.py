"""The corpus jobs: each applies one operator of this package to a whole table.

Every function takes the session and a data folder and returns a lazy table, one row per
document, page, query or piece, ready to be joined to the raw table.  Tokenizer files are
looked up in ``tokenizers``, which defaults to the folder that $TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import quality, toxicity, vector_search
from tollgate.llm.middle import fill_in_middle, original_text
from tollgate.llm.mixture import mix_sources
from tollgate.llm.near_duplicates import near_duplicates
from tollgate.llm.packing import pack_documents
from tollgate.llm.token_records import read_token_records, write_token_records
from tollgate.llm.tokens import tokenizer_definition
from tollgate.llm.url_rules import judge_urls
from tollgate.llm.warc import read_archives, write_archives
from tollgate.session import materialize
from tollgate.sources.tables import read_table

HOST_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
              ("allow", "com", "/fr/"), ("block", "com", "/de/"))
HOLDOUT_FOLDS = 5
PAGE_SEGMENT_BYTES = 1024


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one document that stays of each."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and say what each page's record holds.

    Segments are shorter than common pages, so most pages are put together again from several
    records.  A revisit record has no payload; its size is that of the response it refers to.
    """
    page = lambda record: F.regexp_extract(record, r"^urn:page:(-?\d+)", 1).try_cast("long")
    archives = write_archives(read_table(spark, data_dir, "pages"), segment_bytes=PAGE_SEGMENT_BYTES)
    read = materialize(read_archives(archives).select(
        page(F.col("record_id")).alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        page(F.col("refers_to")).alias("refers_to")), "records-read")
    responses = (read.filter("record_type = 'response'")
                 .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes")).distinct())
    return read.join(responses, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at their target weights takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product to each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    return vector_search.top_k_search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_records(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents as binary records and sum up what reading them back gives."""
    index = write_token_records(read_table(spark, data_dir, "documents"),
                                tokenizer_definition("byte_bpe_50k.json", tokenizers), end_id=0)
    return read_token_records(index).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.Machine:
    """Learn text quality from the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.train(read_table(spark, data_dir, "documents"), labels.filter(~held_out()))


def held_out():
    """One document in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_FOLDS == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is accepted."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score(documents, quality_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Machine:
    """Learn toxicity from the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(read_table(spark, data_dir, "documents"), labels.filter(~toxicity_held_out()))


def toxicity_held_out():
    """One document in four, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, whether it counts as such, and its worst sentence."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(documents, toxicity_model(spark, data_dir))
    return scored.select("doc_id", toxicity_held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.TOXIC).cast("int").alias("predicted"), "worst_part")


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every document in three for fill-in-the-middle training, and rebuild it from the result."""
    cut = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                      digest(F.col("text")).alias("output_sha256"),
                      digest(original_text(F.col("text"), F.col("form"))).alias("restored_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"),
                            tokenizer_definition("word_bpe_49k.json", tokenizers), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def judged_pages(spark: SparkSession, data_dir: str, rules: tuple[tuple[str, str, str], ...] = HOST_RULES) -> DataFrame:
    """Allow or block every page by host rules and by what its aliases are."""
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
