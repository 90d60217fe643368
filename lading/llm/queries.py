"""The corpus operators applied to whole tables, as ``(spark, tables_dir)``.

Each function reads the Parquet tables it needs from ``tables_dir``, runs one
operator over all rows and shapes its result into plain columns.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lading.llm import merkle
from lading.llm.hash_ring import assign_shards
from lading.llm.jaccard_join import similar_groups
from lading.llm.language_id import identify_languages, learn_languages, vocabulary_pieces
from lading.llm.lexical_search import search
from lading.llm.packing import pack_documents
from lading.llm.perspectives import rotate_perspectives
from lading.llm.phrase_counts import phrase_collocations
from lading.llm.phrase_index import contamination
from lading.llm.pseudonyms import pseudonymise
from lading.llm.quality_rules import filter_quality
from lading.llm.token_codes import read_token_documents, write_token_files
from lading.llm.toxicity import learn_toxicity, score_toxicity
from lading.session import shared_dir, stored
from lading.sources.files import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: TOKENIZER_DIR).
    It is read once here and sent to the executors with the task."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def decontaminate(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and report each from the files."""
    path = shared_dir(spark, "token_files")
    write_token_files(read_table(spark, tables, "documents"), path, tokenizer_file())
    return read_token_documents(spark, path)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables, "documents"), tokenizer_file())


def overlapping_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share 85% of their four-word shingles."""
    return similar_groups(read_table(spark, tables, "documents"), width=4, percent=85)


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document.  A third of them, by a hash of doc_id,
    is held out of learning."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    vocabulary = vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = learn_languages(docs.where("not held_out"), vocabulary)
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic every document is.  A quarter of them, by a hash of doc_id, is
    held out of learning."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    labels = read_table(spark, tables, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    model = learn_toxicity(docs.where("not held_out"), labels)
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def pseudonyms(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced.  The
    secret key is the session's ``lading.pseudonymKey``."""
    return pseudonymise(read_table(spark, tables, "documents"), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    """The session's key; the default suits trials only, as anyone can read it here."""
    key = spark.conf.get("lading.pseudonymKey", None)
    if key is None:
        logging.getLogger(__name__).warning("lading.pseudonymKey is not set: these pseudonyms can be reversed")
    return key or "trial key"


def fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, in which the next
    document's start replaces its second half."""
    docs = with_next_text(read_table(spark, tables, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("next_text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                       *[merkle.written(merkle.tree(t)).alias(c) for c, t in (
                           ("fingerprint", F.col("text")), ("edited_fingerprint", edited),
                           ("next_fingerprint", F.col("next_text")))])
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        merkle.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        merkle.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def with_next_text(docs: DataFrame, block: int = 1024) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_text``, the text of the next lower
    doc_id; after the lowest comes the highest.

    Ids are taken in blocks.  The first document of each block is also sent to
    the block before it, so every text is moved once and no task sees more than
    a block at a time.
    """
    docs = docs.withColumn("block", F.floor(F.col("doc_id") / block))
    heads = docs.groupBy("block").agg(F.max("doc_id").alias("head"))
    # one row for each block; the next higher block, or the lowest after the highest
    above = F.lead("block").over(Window.orderBy("block"))
    lowest = F.min("block").over(Window.partitionBy())
    heads = stored(docs.sparkSession, heads.select("head", F.coalesce(above, lowest).alias("to")))
    sent = docs.join(heads, F.col("doc_id") == F.col("head")).select("doc_id", "text", F.col("to").alias("block"))
    rows = docs.withColumn("sent", F.lit(False)).unionByName(sent.withColumn("sent", F.lit(True)))
    order = Window.partitionBy("block").orderBy("sent", F.desc("doc_id"), "text")
    return rows.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit(""))).where("not sent").drop(
        "block", "sent")


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, F.col("doc_id"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return rotate_perspectives(read_table(spark, tables, "conversations").withColumnRenamed("role", "speaker"))


def search_results(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest fixed phrases of two and three words in each language."""
    return phrase_collocations(read_table(spark, tables, "documents"))


def quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are good enough to train on, and the counts behind it."""
    return filter_quality(read_table(spark, tables, "documents"))
