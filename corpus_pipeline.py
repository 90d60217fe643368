"""Prepare a training corpus: from raw documents to packed sequences.

Each stage works on all rows that the one before it kept.  Stages are written as
Parquet tables in the shared folder, so a lost executor or a stopped run costs
one stage at most.

Decisions are about rows, not ids: a row is known by a hash of its id and text, so
rows that share a doc_id but not the text are judged each on its own.  An empty
table stays empty through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.llm.jaccard_join import similar_groups
from lading.llm.language_id import UNKNOWN, identify_languages, learn_languages, vocabulary_pieces
from lading.llm.packing import pack_documents
from lading.llm.phrase_index import contamination
from lading.llm.pseudonyms import pseudonymise
from lading.llm.queries import pseudonym_key, tokenizer_file
from lading.session import stored
from lading.sources.files import read_table


#: The column that holds a row's key within a stage.
ROW = "_row_key"


def row_key() -> Column:
    """A hash that tells rows with another id or text apart."""
    return F.xxhash64("doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without any text to tell a language from (null, empty or
    without letters), and those that no learned language explains better than all
    others together.  Repeated rows are kept.  If no document has a language to
    learn from, none is known and all go."""
    vocabulary = vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = identify_languages(docs, learn_languages(docs, vocabulary))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= 0.5)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of rows with much the same text, keep one.  So one of repeated rows stays,
    too.  Rows without any word are no copies of others, only of themselves."""
    rows = docs.withColumn(ROW, row_key())
    groups = stored(spark, similar_groups(rows.select(F.col(ROW).alias("doc_id"), "text"), width=5, percent=80))
    copies = groups.where("component_id < doc_id").select(F.col("doc_id").alias(ROW)).distinct()
    left = rows.join(copies, ROW, "left_anti")
    repeated = stored(spark, groups.groupBy(F.col("doc_id").alias(ROW)).count().where("count > 1").select(ROW))
    if not repeated.isEmpty():  # most tables repeat no row, and need not be dealt out again
        left = left.join(repeated, ROW, "left_anti").unionByName(left.join(repeated, ROW, "left_semi").dropDuplicates([ROW]))
    return left.select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark passages to a notable part.  Null texts,
    repeated rows and documents beside an empty benchmark are kept."""
    rows = docs.withColumn(ROW, row_key())
    found = contamination(rows.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, tables, "benchmark"))
    hit = found.where("contaminated").select(F.col("doc_id").alias(ROW)).distinct()
    return rows.join(hit, ROW, "left_anti").select(docs.columns)


def hide_personal_values(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms.  Every row is
    kept; null texts stay null."""
    return pseudonymise(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all documents in training sequences, one row per piece.  Repeated rows
    are packed each; a null text is an end mark alone."""
    return pack_documents(docs.select("doc_id", "text"), tokenizer_file())


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_test_items),
    ("pseudonyms", hide_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``; returns the last one's rows."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
