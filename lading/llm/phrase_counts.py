"""Phrase counts and collocations from weighted acyclic automata.

Every word of a corpus starts one path: itself and the words after it in the same
piece of text, filled up with end marks.  A phrase occurs as often as paths begin
with it, so counts of all phrases are sums over ranges of the sorted paths.

1. Each task turns the sorted paths of some texts into automata that spell a path
   and give its count: states are made in sorted order from the last word to the
   first, and a register keeps one of all equal states.
2. Automata are cut at phrases that deal a sample's paths evenly.  What lies in one
   range meets in one task, which unites the automata and sums weights over each
   prefix.  A prefix that reaches into other ranges is a partial sum in each, so
   a very common word spreads over many tasks.
3. A phrase's parts are phrases, too: joining the counts with themselves along
   each cut gives what is needed to rate it.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lading.llm.arrow_text import byte_table, pieces, ranges, text_bytes, words
from lading.session import ship_package, stored

#: A task unites automata once it holds this many new paths.
UNITE_PATHS = 2_000_000
#: Positions that each partition gives to the sample that sets the ranges.
SAMPLE_PATHS = 256

PIECE_END = r"[.,;:!?\x0A-\x0D]"
_SEPARATORS = byte_table(r"[\x20\x09.,;:!?\x0A-\x0D]")
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True


class Paths(NamedTuple):
    """Sorted distinct paths.  ``labels`` has a row for each: numbers of words in
    the sorted ``alphabet``, from 1; 0 is the end mark."""

    alphabet: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def text_paths(texts: pa.Array, width: int) -> tuple[pa.Array, np.ndarray]:
    """The sorted alphabet of some texts and the path from each of their words."""
    data, offsets = text_bytes(texts)
    distinct, codes, starts = words(texts, _SEPARATORS)
    order = pc.sort_indices(distinct).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(1, len(order) + 1)
    inside = _SEPARATORS[data] != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    piece = np.cumsum(_ENDS[data])[begins] + np.repeat(np.arange(len(texts)), np.diff(starts))
    labels = np.zeros((len(codes), width), np.int32)
    for i in range(width):
        end = max(len(codes) - i, 0)
        labels[:end, i] = np.where(piece[i:] == piece[:end], rank[codes[i:]], 0)
    return distinct.take(pa.array(order)), labels


def distinct_paths(labels: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct rows of ``labels`` and the sum of their weights (1 each by default)."""
    group = labels[:, 0].astype(np.int64)
    for column in labels.T[1:]:
        _, first, group = np.unique(group << 32 | column, return_index=True, return_inverse=True)
    return labels[first], np.bincount(group, weights, len(first)).astype(np.int64)


def heads_of(labels: np.ndarray, depth: int) -> np.ndarray:
    """Where sorted paths with another prefix of ``depth`` labels begin."""
    changed = np.ones(len(labels), bool)
    changed[1:] = (labels[1:, :depth] != labels[:-1, :depth]).any(1)
    return np.flatnonzero(changed)


def build(paths: Paths) -> bytes:
    """An automaton with the given paths.  Its layers, last words first, hold the
    arcs (label, target) of their distinct states; the targets of the last
    words are weights."""
    used, labels = np.unique(paths.labels, return_inverse=True)
    labels, target, layers = labels.reshape(paths.labels.shape).astype(np.int32), paths.weights.astype(np.int32), []
    for depth in range(labels.shape[1] - 1, -1, -1):
        heads = heads_of(labels, depth) if depth else np.zeros(1, np.int64)
        arcs = np.stack([labels[:, depth], target], 1)
        raw, cuts, register = arcs.tobytes(), [*(8 * heads).tolist(), 8 * len(arcs)], {}
        target = np.array([register.setdefault(raw[a:b], len(register)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                          np.int32)
        layers.append((np.array([len(state) // 8 for state in register], np.int32), b"".join(register)))
        labels = labels[heads]
    alphabet = paths.alphabet.take(pa.array(used[used > 0] - 1))
    return pickle.dumps((bool(used[0] == 0), b" ".join(alphabet.to_pylist()), layers))


def spell(automaton: bytes) -> Paths:
    """The paths of an automaton."""
    ends, alphabet, layers = pickle.loads(automaton)
    state, labels = np.zeros(1, np.int64), np.zeros((1, 0), np.int32)
    for sizes, arcs in reversed(layers):
        arcs, n = np.frombuffer(arcs, np.int32).reshape(-1, 2), sizes[state]
        at = ranges((np.cumsum(sizes) - sizes)[state], n)
        labels = np.column_stack([np.repeat(labels, n, 0), arcs[at, 0]])
        state = arcs[at, 1]
    return Paths(pa.array(alphabet.split(b" ") if alphabet else [], pa.binary()), labels + np.int32(not ends), state)


def unite(parts: list[Paths]) -> Paths:
    """The union of some automata's paths; weights of equal paths are summed."""
    coded = pa.chunked_array([p.alphabet for p in parts]).combine_chunks().dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(1, len(order) + 1)
    numbers, at, labels = rank[coded.indices.to_numpy()], 0, []
    for p in parts:
        labels.append(np.append(np.int32(0), numbers[at:at + len(p.alphabet)])[p.labels])
        at += len(p.alphabet)
    return Paths(coded.dictionary.take(pa.array(order)),
                 *distinct_paths(np.concatenate(labels), np.concatenate([p.weights for p in parts])))


def place_of(path: tuple[bytes, ...], alphabet: np.ndarray, labels: np.ndarray) -> int:
    """How many of the sorted paths come before ``path``; an empty word is an end mark."""
    low, high = 0, len(labels)
    for depth, word in enumerate(path):
        at = int(np.searchsorted(alphabet, word)) if word else -1
        here = labels[low:high, depth]
        low, high = low + np.searchsorted(here, at + 1), low + np.searchsorted(here, at + 1, side="right")
        if word and (at == len(alphabet) or alphabet[at] != word):
            return int(low)
    return int(low)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for part in pieces(batch, "text"):
            for lang in part["lang"].unique().to_pylist():
                yield lang, part["text"].filter(pc.equal(part["lang"], lang))


def _sampled(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            some = pa.array(np.unique(np.linspace(0, batch.num_rows - 1, 64).astype(int)))
            found = [(lang, alphabet, path) for lang, texts in _by_language([batch.take(some)])
                     for alphabet, labels in [text_paths(texts, width)] for path in labels]
            found = found[:: len(found) // SAMPLE_PATHS + 1]
            spelled = [[alphabet[int(n) - 1].as_py() if n else b"" for n in path] for _, alphabet, path in found]
            yield pa.RecordBatch.from_arrays([pa.array([lang for lang, _, _ in found], pa.string()),
                                              pa.array(spelled, pa.list_(pa.binary()))], ["lang", "path"])
            break
    return rows


def _shards(width: int, cuts: list[tuple[str, tuple[bytes, ...]]]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            alphabet, labels = text_paths(texts, width)
            if not len(labels):
                continue
            labels, weights = distinct_paths(labels)
            first = bisect_left(cuts, (lang, ()))
            names, labels = alphabet.to_numpy(zero_copy_only=False), np.asfortranarray(labels)
            at = [0, *(place_of(path, names, labels) for own, path in cuts[first:] if own == lang), len(labels)]
            parts = [(first + i, build(Paths(alphabet, labels[a:b], weights[a:b])))
                     for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _ in parts], pa.int32()), pa.array([lang] * len(parts), pa.string()),
                pa.array([x for _, x in parts], pa.binary())], ["part", "lang", "automaton"])
    return rows


def prefix_sums(paths: Paths, least: int) -> Iterator[tuple[str, int, int]]:
    """``(phrase, words, sum)`` for every prefix with ``least`` occurrences, and
    for those of the first and the last path, which may go on in other ranges."""
    yield "", 0, int(paths.weights.sum())
    for depth in range(1, paths.labels.shape[1] + 1):
        heads = heads_of(paths.labels, depth)
        sums = np.add.reduceat(paths.weights, heads)
        wanted = sums >= least
        wanted[[0, -1]] = True
        wanted &= paths.labels[heads, depth - 1] > 0
        spelled = [paths.alphabet.take(pa.array(column - 1)).to_pylist() for column in paths.labels[heads[wanted], :depth].T]
        for phrase, n in zip(zip(*spelled, strict=True), sums[wanted].tolist(), strict=True):
            yield b" ".join(phrase).decode(), depth, n


def _united(least: int):
    def summed(key: tuple, parts: list[Paths]) -> pa.RecordBatch:
        found = list(prefix_sums(unite(parts), least)) if parts else []
        return pa.RecordBatch.from_arrays([
            pa.array([key[1]] * len(found), pa.string()), pa.array([f[0] for f in found], pa.string()),
            pa.array([f[1] for f in found], pa.int32()), pa.array([f[2] for f in found], pa.int64())],
            ["lang", "phrase", "n_words", "n"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, new = (None, None), [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch["part"][i].as_py(), batch["lang"][i].as_py()
                if own != key:
                    yield summed(key, parts)
                    key, parts, new = own, [], 0
                parts.append(spell(batch["automaton"][i].as_py()))
                new += len(parts[-1].labels)
                if new > UNITE_PATHS:
                    parts, new = [unite(parts)], 0
        yield summed(key, parts)
    return rows


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``(lang, phrase, n_words, n)``: how often each phrase of one to ``longest``
    words occurs in ``docs`` (lang, text), for phrases with ``least`` occurrences.
    The empty phrase counts all words of a language.

    Texts are split at ``[.,;:!?]`` and line ends; words are runs of anything
    but spaces and tabs, A-Z lower-cased.  A phrase lies within one piece.  A null
    language is ``und``, a null text has no words, repeated rows count again.
    """
    if longest < 2:
        raise ValueError("longest must be 2 or more")
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = docs.mapInArrow(_sampled(longest), "lang string, path array<binary>").orderBy(F.rand(1)).limit(100 * parts)
    seen = sorted((lang, tuple(map(bytes, path))) for lang, path in sample.collect())
    cuts = sorted({seen[i * len(seen) // parts] for i in range(1, parts)}) if seen else []
    shards = docs.mapInArrow(_shards(longest, cuts), "part int, lang string, automaton binary")
    sums = shards.repartitionById(parts, F.pmod("part", F.lit(parts))).sortWithinPartitions("part", "lang").mapInArrow(
        _united(least), "lang string, phrase string, n_words int, n long")
    return sums.groupBy("lang", "phrase").agg(F.first("n_words").alias("n_words"), F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("n_words") == 0))


def collocations(counts: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far
    oftener than apart, from stored ``phrase_counts``.

    A phrase cut in two parts with ``l`` and ``r`` occurrences scores a million times
    ``a * a / (l * r)``, rounded down; its lowest-scoring cut counts, the first
    of equal ones.  A phrase is left out if a longer one holds it and occurs at least
    half as often.  Equal scores go by ``a``, then by the phrase.
    """
    phrases = counts.where("n_words > 1").withColumnRenamed("n", "a")
    spelled = F.split("phrase", " ")

    def run(first, length):
        return F.array_join(F.slice(spelled, first, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("left"),
                       run(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000BD)"
                   " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    rated = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("n_words") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.col("n_words") - n + 1), lambda i: run(i, n)))))
    held = phrases.where("n_words > 2").select("lang", inner.alias("phrase"), F.col("a").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    rated = rated.join(held, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = rated.withColumn("rank", rank).where(F.col("rank") <= top)
    totals = counts.where("n_words = 0").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least: int = 10) -> DataFrame:
    """``collocations`` of the texts in ``docs`` (lang, text)."""
    return collocations(stored(docs.sparkSession, phrase_counts(docs, longest, least)), top)
