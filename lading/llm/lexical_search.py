"""Ranked lexical search for many queries at once.

Queries on one subject share terms.  Before scoring, sets of terms that several
queries have in common are mined; such a set becomes a node that sums its terms'
scores once for every document, and queries (and larger nodes) add up nodes
instead of terms.  Nodes and queries form an acyclic graph that is evaluated for
a few hundred documents at a time.

The corpus is read once: its occurrences of query terms are stored, corpus
statistics come from there, then the scores.  Queries are taken in blocks of
bounded size, and each task keeps only its best documents for every query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lading.llm.arrow_text import ALPHANUMERIC, pieces, words
from lading.session import ship_package, stored

#: About as many words of queries are searched for at a time.
BLOCK_WORDS = 50_000
DOCS_AT_ONCE = 256
_POSTINGS = "n_docs long, n_terms long, doc_ids binary, lengths binary, places binary, counts binary"


class Plan(NamedTuple):
    """``nodes``: for each shared node the numbers of its parts; ``queries``: the
    same for each query.  Numbers below the count of terms are terms, the
    others nodes, each after all of its parts."""

    nodes: list[np.ndarray]
    queries: list[np.ndarray]


def share_terms(has: np.ndarray) -> Plan:
    """Mine term sets that queries share.  ``has[q, t]`` tells whether query ``q``
    has term ``t``.

    The largest set of parts that any two queries have in common becomes a node
    and replaces these parts in all queries that have them all, until no two
    queries share two parts.
    """
    terms, nodes = has.shape[1], []
    has = has.copy()
    common = has.astype(np.float32) @ has.T.astype(np.float32)
    np.fill_diagonal(common, 0)
    while len(has) and common.max() >= 2:
        a, b = np.unravel_index(np.argmax(common), common.shape)
        parts = np.flatnonzero(has[a] & has[b])
        users = np.flatnonzero(has[:, parts].all(1))
        has[np.ix_(users, parts)] = False
        if terms + len(nodes) == has.shape[1]:
            has = np.pad(has, ((0, 0), (0, 256)))
        has[users, terms + len(nodes)] = True
        nodes.append(parts)
        common[users] = has[users].astype(np.float32) @ has.T.astype(np.float32)
        common[:, users] = common[users].T
        common[users, users] = 0
    return Plan(nodes, [np.flatnonzero(row) for row in has])


def _postings(vocabulary):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(vocabulary.value, pa.binary())
        for batch in batches:
            for part in pieces(batch, "text"):
                distinct, codes, starts = words(part["text"], ALPHANUMERIC)
                term = pc.fill_null(pc.index_in(distinct, value_set=wanted), -1).to_numpy(zero_copy_only=False)[codes]
                known, lengths = term >= 0, np.diff(starts)
                doc = np.repeat(np.arange(len(lengths)), lengths)[known]
                places, counts = np.unique(doc * len(wanted) + term[known], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (
                        part["doc_id"].to_numpy(zero_copy_only=False), lengths.astype(np.int64), places.astype(np.int64),
                        counts.astype(np.int32)))], ["n_docs", "n_terms", "doc_ids", "lengths", "places", "counts"])
    return rows


def _document_counts(terms: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for places in batch["places"].to_pylist():
                total += np.bincount(np.frombuffer(places, np.int64) % terms, minlength=terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "df"])
    return rows


def document_scores(plan: Plan, term: np.ndarray, doc: np.ndarray, parts: np.ndarray, terms: int, docs: int) -> np.ndarray:
    """Scores of every query (rows) for every document (columns), given each
    term's part of a document's score."""
    sums = np.zeros((terms + len(plan.nodes), docs), np.int64)
    sums[term, doc] = parts
    for i, node in enumerate(plan.nodes):
        np.add.reduce(sums[node], 0, out=sums[terms + i])
    return np.stack([np.add.reduce(sums[query], 0) for query in plan.queries])


def first_of_each(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """The places of each query's ``top`` best entries, equal scores by doc_id."""
    order = np.lexsort((doc, -score, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < top]


def _best(block, top: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, plan, weights, n_docs, n_terms = block.value
        best, least = np.zeros((3, 0), np.int64), np.ones(len(plan.queries), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths, places = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "lengths", "places"))
                counts, doc, term = np.frombuffer(row["counts"], np.int32).astype(np.int64), *np.divmod(places, len(weights))
                m = 50 + 50 * lengths[doc] * n_docs // max(n_terms, 1)
                parts = weights[term] * (1_000_000_000 * counts // (1000 * counts + 20 * m))
                for begin in range(0, len(ids), DOCS_AT_ONCE):
                    a, b = np.searchsorted(doc, (begin, begin + DOCS_AT_ONCE))
                    scores = document_scores(plan, term[a:b], doc[a:b] - begin, parts[a:b], len(weights),
                                             min(DOCS_AT_ONCE, len(ids) - begin))
                    query, found = np.nonzero(scores >= least[:, None])
                    best = np.concatenate([best, [query, scores[query, found], ids[begin + found]]], 1)
                    if best.shape[1] > 4 * top * len(least):
                        best = best[:, first_of_each(*best, top)]
                        full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == top)
                        least[full] = best[1, np.searchsorted(best[0], full, side="right") - 1]
        best = best[:, first_of_each(*best, top)]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(best.shape[1], TaskContext.get().partitionId(), np.int64)),
                                          pa.array(names[best[0]]), *map(pa.array, best[1:])],
                                         ["task", "item_id", "score", "doc_id"])
    return rows


def _blocks(queries: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each query, some queries at a time.  Rows with one id are one
    query, so they are read in the order of ids."""
    block, size = {}, 0
    for item, text in queries.orderBy("item_id").toLocalIterator():
        terms = set(words(pa.array([text]), ALPHANUMERIC)[0].to_pylist())
        if size + len(terms) > BLOCK_WORDS and item not in block:
            yield block
            block, size = {}, 0
        block[item] = block.get(item, set()) | terms
        size += len(terms)
    yield block


def search(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best rows of ``docs`` (doc_id, text) for each of ``queries``
    (item_id, text): item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased.  A term counts more the fewer documents hold it and the oftener it
    stands in the document, less so in long documents; all sums are integers.
    Equal scores go by doc_id, documents with score 0 are left out.  Texts that are
    null or hold no term count as no document, nor do rows without a doc_id.
    Repeated rows count and rank as often as they occur.  Queries without id or
    terms find nothing; rows with the same item_id are one query.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = queries.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    found = None
    for block in _blocks(queries):
        ranked = _search_block(docs, {i: terms for i, terms in block.items() if terms}, top)
        found = ranked if found is None else found.union(ranked)
    return found


def _search_block(docs: DataFrame, queries: dict[int, set[bytes]], top: int) -> DataFrame:
    spark = docs.sparkSession
    if not queries:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    terms = sorted(set().union(*queries.values()))
    number = {term: i for i, term in enumerate(terms)}
    has = np.zeros((len(queries), len(terms)), bool)
    for row, own in zip(has, queries.values(), strict=True):
        row[[number[term] for term in own]] = True
    vocabulary = spark.sparkContext.broadcast(terms)
    postings = stored(spark, docs.mapInArrow(_postings(vocabulary), _POSTINGS))
    vocabulary.destroy()
    n_docs, n_terms = postings.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(terms), np.int64)
    for term, df in postings.select("places").mapInArrow(_document_counts(len(terms)), "term long, df long").groupBy(
            "term").agg(F.sum("df")).collect():
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    plan = spark.sparkContext.broadcast((np.array(list(queries)), share_terms(has), weights, n_docs, n_terms))
    best = stored(spark, postings.mapInArrow(_best(plan, top), "task long, item_id long, score long, doc_id long"))
    plan.destroy()
    order = [F.desc("score"), "doc_id"]
    # first among the tasks of a group, so that no task meets the entries of all others
    near = best.withColumn("near", F.row_number().over(
        Window.partitionBy("item_id", F.pmod("task", F.lit(64))).orderBy(*order))).where(F.col("near") <= top)
    return near.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(
        F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
