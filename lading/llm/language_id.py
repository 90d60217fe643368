"""Language identification with unigram models over word pieces.

Every language has a probability for each piece of one fixed public vocabulary.
A word can be cut into pieces in many ways; its probability is the sum over all
of them, which a forward pass over its bytes computes without listing any.  The
piece probabilities are learned by expectation maximisation with the same sums.

Words of much the same length go through the pass together, and a batch's
repeated words are scored once.  On the way through a long word the sums are
scaled, so that its probability may be smaller than a number can be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.arrow_text import byte_table, pieces, returning_memory, words
from lading.session import ship_package

#: Words are runs of ASCII letters and non-ASCII characters.
LETTERS = byte_table(r"[\x00-\x40\x5B-\x60\x7B-\x7F]")
#: After so many bytes the sums are scaled.
SCALED = 32
#: So many bytes of words go through a pass together, or one longer word.
TOGETHER = 1 << 20
#: What follows the end of the shorter ones among them.
END = 256
FLOOR = 1e-8
UNKNOWN = "und"


@dataclass(frozen=True)
class Model:
    """Piece probabilities (pieces x languages) and the pieces' byte tree."""

    languages: list[str]
    children: np.ndarray
    piece: np.ndarray
    probability: np.ndarray


def vocabulary_pieces(model_file: str) -> list[bytes]:
    """The lower-cased pieces of a ``sentencepiece`` model, with a space where a
    piece starts a word, and every single byte, so that any word can be cut."""
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file)
    written = (vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())
               if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)))
    return sorted({p.replace("▁", " ").lower().encode() for p in written} | {bytes([b]) for b in range(256)})


def byte_tree(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(children, piece)``: the node that a byte leads to from a node (0:
    none, and the root itself), and the piece that ends at a node or -1."""
    nodes, ends = [{}], [-1]
    for number, text in enumerate(pieces):
        at = 0
        for b in text:
            if b not in nodes[at]:
                nodes[at][b] = len(nodes)
                nodes.append({})
                ends.append(-1)
            at = nodes[at][b]
        ends[at] = number
    children = np.zeros((len(nodes), 257), np.int32)
    for at, own in enumerate(nodes):
        children[at, list(own)] = list(own.values())
    return children, np.array(ends, np.int32)


def _by_length(distinct: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(word numbers, lengths, bytes)``, a matrix of bytes for some words of much
    the same length.  A word starts with a space."""
    texts = [b" " + w for w in distinct.to_numpy(zero_copy_only=False)]
    lengths = np.array([len(w) for w in texts], np.int64)
    order = np.argsort(lengths, kind="stable")
    lengths, at = lengths[order], 0
    while at < len(order):
        most = int(lengths[at] if lengths[at] <= SCALED else lengths[at] * 5 // 4)
        end = min(int(np.searchsorted(lengths, most, side="right")), at + max(TOGETHER // most, 1))
        most, own = int(lengths[end - 1]), order[at:end]
        text = np.frombuffer(b"".join(texts[i].ljust(most) for i in own), np.uint8).reshape(len(own), most)
        yield own, lengths[at:end], np.where(np.arange(most) < lengths[at:end, None], text, END)
        at = end


def _steps(model: Model, text: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(end, rows, pieces)`` for the pieces that begin at byte ``start``."""
    rows, node = np.arange(len(text)), np.zeros(len(text), np.int32)
    for end in range(start, text.shape[1]):
        node = model.children[node, text[rows, end]]
        rows, node = rows[node > 0], node[node > 0]
        if not len(rows):
            return
        piece = model.piece[node]
        yield end + 1, rows[piece >= 0], piece[piece >= 0]


def _forward(model: Model, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed probability of all ways to cut the bytes before each position, and
    the logarithm of what it is to be multiplied by."""
    total = np.zeros((text.shape[1] + 1, len(text), len(model.languages)))
    scale = np.zeros_like(total)
    total[0] = 1
    for start in range(text.shape[1]):
        if start and start % SCALED == 0:
            by = np.where(total[start] > 0, total[start], 1)
            total[start:] /= by
            scale[start:] += np.log(by)
        for end, rows, piece in _steps(model, text, start):
            total[end, rows] += total[start, rows] * model.probability[piece]
    return total, scale


def word_scores(model: Model, distinct: pa.Array) -> np.ndarray:
    """The log-probability of each word in each language."""
    out = np.zeros((len(distinct), len(model.languages)))
    for numbers, lengths, text in _by_length(distinct):
        total, scale = _forward(model, text)
        last = lengths, np.arange(len(text))
        out[numbers] = np.log(total[last]) + scale[last]
    return out


def _expected_counts(model: Model, distinct: pa.Array, counts: np.ndarray) -> np.ndarray:
    """How often each piece is used over all ways to cut the counted words."""
    out = np.zeros_like(model.probability)
    for numbers, lengths, text in _by_length(distinct):
        before, scale = _forward(model, text)
        last = lengths, np.arange(len(text))
        weight = counts[numbers] / before[last]
        after = np.zeros_like(before)
        after[last] = 1
        for start in range(text.shape[1] - 1, -1, -1):
            for end, rows, piece in _steps(model, text, start):
                rest = model.probability[piece] * after[end, rows]
                if text.shape[1] > SCALED:
                    rest *= np.exp(scale[start, rows] - scale[end, rows])
                after[start, rows] += rest
                used = before[start, rows] * rest * weight[rows]
                for k in range(out.shape[1]):
                    out[:, k] += np.bincount(piece, used[:, k], len(out))
    return out


def fit(distinct: pa.Array, counts: np.ndarray, languages: list[str], vocabulary: list[bytes],
        rounds: int = 3) -> Model:
    """Piece probabilities from word counts (words x languages)."""
    children, piece = byte_tree(vocabulary)
    lengths = np.array([len(p) for p in vocabulary], float)[:, None]
    even = np.repeat(np.exp(-lengths), len(languages), 1)
    model = Model(languages, children, piece, even / even.sum(0))
    for _ in range(rounds):
        used = _expected_counts(model, distinct, counts)
        model = Model(languages, children, piece, np.maximum(used / np.maximum(used.sum(0), 1), FLOOR))
    kept = (model.probability.max(1) > FLOOR) | (lengths[:, 0] == 1)
    children, piece = byte_tree([p for p, k in zip(vocabulary, kept, strict=True) if k])
    return Model(languages, children, piece, model.probability[kept])


def learn_languages(labelled: DataFrame, vocabulary: list[bytes], texts_per_language: int = 300) -> Model:
    """Learn every language in ``labelled`` (doc_id, text, lang).

    About ``texts_per_language`` whole texts of each are used, chosen by a hash
    of doc_id; rows with a null text or lang are left out.  The languages must be few
    enough to list; without any, no text will have a known language.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((1, 257), np.int32), np.full(1, -1, np.int32), np.zeros((0, 0)))
    rate = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, texts_per_language / n)])[F.col("lang")]
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    counted = labelled.where(drawn < rate).select("lang", "text").mapInArrow(
        _word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted["lang"].to_pylist()))
    word = counted["word"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(word.dictionary), len(languages)))
    language = pc.index_in(counted["lang"].combine_chunks(), value_set=pa.array(languages, pa.string()))
    counts[word.indices.to_numpy(), language.to_numpy(zero_copy_only=False)] = counted["n"].to_numpy()
    return fit(word.dictionary, counts, languages, vocabulary)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            distinct, codes, starts = words(part["text"], LETTERS)
            langs = part["lang"].to_pylist()
            for lang in set(langs):
                own = [codes[starts[i]:starts[i + 1]] for i, k in enumerate(langs) if k == lang]
                n = np.bincount(np.concatenate(own), minlength=len(distinct))
                seen = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(seen), pa.string()), distinct.take(pa.array(seen)), pa.array(n[seen])],
                    ["lang", "word", "n"])


def _identified(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in pieces(batch, "text"):
                if not model.languages:
                    unknown = [pa.array([UNKNOWN] * part.num_rows, pa.string()), pa.array(np.zeros(part.num_rows))]
                    yield pa.RecordBatch.from_arrays([*part.columns, *unknown], [*part.schema.names, "lang_pred", "lang_score"])
                    continue
                distinct, codes, starts = words(part["text"], LETTERS)
                scores = word_scores(model, distinct)
                total = np.zeros((part.num_rows, len(model.languages)))
                filled = np.flatnonzero(starts[:-1] < starts[1:])
                if len(filled):
                    total[filled] = np.add.reduceat(scores[codes], starts[filled])
                odds = np.exp(total - total.max(1, keepdims=True))
                best = total.argmax(1)
                lettered = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False)
                names = pa.array([model.languages[i] for i in best], pa.string())
                sure = pa.array(odds.max(1) / odds.sum(1))
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in part.schema.names]
                    + [pc.if_else(lettered, names, UNKNOWN), pc.if_else(lettered, sure, 0.0)],
                    [*part.schema.names, "lang_pred", "lang_score"])
    return rows


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, the language that makes the whole text most
    likely, and ``lang_score``, its share of the likelihood of all (0 to 1).

    A text that is null or has no letter is ``und`` with score 0.  Only the text
    is looked at.  Other columns, repeated rows and nulls are kept;
    existing columns of the two names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "lang_score")
    schema = docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return docs.mapInArrow(returning_memory(_identified(docs.sparkSession.sparkContext.broadcast(model))), schema)
