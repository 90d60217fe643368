"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few toxic texts are marked, and the unmarked ones are not all harmless.  So the
classifier minimises the non-negative positive-unlabelled risk: the loss of
calling unlabelled text harmless, less the part of it that the known share of
toxic text explains, never below zero.

The features are the distinct words of a whole text that stand out in toxic
texts: a short word list, which is learned and not given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.arrow_text import ALPHANUMERIC, hash_words, pieces, words
from lading.session import ship_package, stored

#: A word counts as a feature if so many confirmed toxic texts have it.
LEAST_TEXTS = 4
#: By how many standard errors a word must be more frequent in toxic texts to
#: be a feature.
STANDS_OUT = 5.0


@dataclass(frozen=True)
class Model:
    """Weights of words, by their hash in ascending order, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def standing_out(marked: np.ndarray, confirmed: int, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words stand out in confirmed texts, and the error of their share there.
    ``marked`` counts the ``confirmed`` texts with each word, ``often`` is its share
    among all texts."""
    often = np.clip(often, 1e-4, 1 - 1e-4)
    error = np.sqrt(often * (1 - often) / confirmed)
    return (marked >= LEAST_TEXTS) & (marked / confirmed - often >= STANDS_OUT * error), error


def toxic_share(confirmed: np.ndarray, steps: np.ndarray, texts: np.ndarray) -> float:
    """The share of toxic texts among all: above a good threshold nearly all texts
    are toxic, so their share there, over that of the confirmed ones, tells it.
    The threshold with the lowest such ratio counts, with a margin for small
    numbers.  Scores are steps; of all texts, ``texts`` have the score ``steps``."""
    order = np.argsort(steps)
    steps, confirmed = steps[order], np.sort(confirmed)
    below = np.append(0, np.cumsum(texts[order]))
    above = 1 - np.searchsorted(confirmed, confirmed) / len(confirmed)
    open_above = 1 - below[np.searchsorted(steps, confirmed)] / max(below[-1], 1)
    margin = np.sqrt(1 / len(confirmed)) + np.sqrt(1 / max(below[-1], 1))
    best = int(((open_above + margin) / above).argmin())
    return float(np.clip(open_above[best] / above[best], 0.001, 0.5))


def _minimise(row: np.ndarray, column: np.ndarray, words: int, toxic: np.ndarray, prior: float,
              toll: np.ndarray, rounds: int = 300, rate: float = 0.05) -> np.ndarray:
    """Weights of the words, then the bias, for texts (rows) with these words.
    ``toll`` is what each word's weight costs."""
    marked, unlabelled = toxic / max(toxic.sum(), 1), ~toxic / max((~toxic).sum(), 1)
    harmless = unlabelled - prior * marked
    weights = np.append(np.zeros(words), np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        score = np.bincount(row, weights[column], len(toxic)) + weights[-1]
        p = _sigmoid(score)
        # where the risk of "harmless" is below zero, only that is mended
        above = harmless @ np.logaddexp(0, score) >= 0
        slope = prior * marked * (p - 1) + harmless * p if above else -harmless * p
        gradient = np.append(np.bincount(column, slope[row], words), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.95 * square + 0.05 * gradient**2
        pace = rate / (np.sqrt(square / (1 - 0.95**step)) + 1e-4)
        weights -= pace * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - pace[:-1] * toll, 0)
    return weights


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text and distinct word."""
    for batch in batches:
        for part in pieces(batch, "text"):
            distinct, codes, starts = words(part["text"], ALPHANUMERIC)
            hashes = hash_words(distinct).view(np.int64)
            for a, b in zip(starts, starts[1:], strict=False):
                yield pa.RecordBatch.from_arrays([pa.array(hashes[np.unique(codes[a:b])])], ["word"])


def known_words(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, word)`` numbers, each pair once, of the words whose hashes are in the
    sorted array ``known``."""
    distinct, codes, starts = words(texts, ALPHANUMERIC)
    hashes = hash_words(distinct)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    number = np.where(known[at] == hashes, at, -1)[codes] if len(known) else np.full(len(codes), -1)
    where = np.flatnonzero(number >= 0)
    text = np.searchsorted(starts, where, side="right") - 1
    return np.divmod(np.unique(text * max(len(known), 1) + number[where]), max(len(known), 1))


def _document_counts(shared):
    """How many texts have each known word; number -1 counts all texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts = shared.value, 0
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for part in pieces(batch, "text"):
                total += np.bincount(known_words(part["text"], known)[1], minlength=len(known))
                texts += part.num_rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], texts))],
                                         ["word", "n"])
    return rows


def _feature_rows(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                text, word = known_words(part["text"], shared.value)
                own = np.split(word.astype(np.int32), np.searchsorted(text, np.arange(1, part.num_rows)))
                yield pa.RecordBatch.from_arrays(
                    [part["toxic"], pa.array([w.tobytes() for w in own], pa.binary())], ["toxic", "words"])
    return rows


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 3000, most_open: int = 6000) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Rows labelled 1 are confirmed toxic; all documents together, those among
    them, are the unlabelled text.  How often words occur in it, and what share of
    it is toxic, is counted over all documents.  Only the weights are fitted on a
    sample, about ``most_toxic`` confirmed and ``most_open`` unlabelled texts chosen
    by a hash of doc_id.  Null labels count as none; if any row of a document says 1,
    it is toxic.  Without a confirmed text every score is the same, low one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    toxic, labelled = labels.agg(F.sum((F.col("toxic") == 1).cast("int")), F.count("*")).first()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    marked = stored(spark, labels.where(F.col("toxic") == 1).where(drawn < most_toxic / max(toxic or 0, 1)).select("doc_id"))
    docs = docs.select("doc_id", "text")
    confirmed = stored(spark, docs.join(marked, "doc_id").select("text", F.lit(True).alias("toxic")))
    n_confirmed = confirmed.count()
    if not n_confirmed:
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(0.001)))

    counted = confirmed.select("text").mapInArrow(_distinct_words, "word long").groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS).toArrow()
    known = counted["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, marked_texts = known[order], counted["n"].to_numpy()[order]
    everywhere = np.zeros(len(known) + 1, np.int64)
    for word, n in docs.select("text").mapInArrow(
            _document_counts(spark.sparkContext.broadcast(known)), "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        everywhere[word] = n
    n_docs = int(everywhere[-1])
    used, error = standing_out(marked_texts, n_confirmed, everywhere[:-1] / n_docs)
    known, error = known[used], error[used]

    unlabelled = docs.where(drawn < most_open / n_docs).select("text", F.lit(False).alias("toxic"))
    sample = confirmed.union(unlabelled).mapInArrow(
        _feature_rows(spark.sparkContext.broadcast(known)), "toxic boolean, words binary").toArrow()
    is_toxic = np.array(sample["toxic"].to_pylist(), bool)
    texts = [np.frombuffer(w, np.int32) for w in sample["words"].to_pylist()]
    row, column = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    prior = min(max(toxic / labelled, 0.001), 0.5)
    weights = _minimise(row, column, len(known), is_toxic, prior, prior * error / 5)
    # a first fit yields a better share of toxic texts, with which the second one is made
    step = F.floor(20 * F.ln(F.col("toxicity") / (1 - F.col("toxicity") + 1e-300)))
    seen = score_toxicity(docs.select("text"), Model(known, weights[:-1], float(weights[-1]))).groupBy(
        step.alias("step")).agg(F.count("*").alias("n")).toPandas()
    own = np.floor(20 * (np.bincount(row, weights[column], len(texts)) + weights[-1]))[is_toxic]
    prior = toxic_share(own, seen["step"].to_numpy(), seen["n"].to_numpy())
    weights = _minimise(row, column, len(known), is_toxic, prior, prior * error / 5)
    return Model(known, weights[:-1], float(weights[-1]))


def _scored(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in pieces(batch, "text"):
                text, word = known_words(part["text"], model.words)
                score = _sigmoid(np.bincount(text, model.weights[word], part.num_rows) + model.bias)
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in part.schema.names] + [pa.array(score)], [*part.schema.names, "toxicity"])
    return rows


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, of each whole text.  Null and
    empty texts get the score of a text without any known word.  Other columns
    and repeated rows are kept; an existing column ``toxicity`` is replaced."""
    ship_package(docs.sparkSession)
    docs = docs.drop("toxicity")
    return docs.mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(model)),
                           docs.withColumn("toxicity", F.lit(0.0)).schema)
