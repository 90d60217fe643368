"""Quality rules for texts as a short-circuit cascade.

Counts that every rule may need are made for all texts.  Texts that fail a plain
rule on them (too few words, too much repetition) are out.  The others meet the
cascade: every task runs all rules on its first texts, notes what share each
rejects and what CPU time it takes, and from then on applies the rule with
most rejections for its time first.  A rule sees only texts that all rules before
it let pass.  A text is kept if no rule rejects it, so the order changes the time,
never the result, and a repeated task gives the same rows.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.arrow_text import mix, pieces, ranges, text_bytes, words
from lading.session import ship_package

Counts = dict[str, np.ndarray]
#: A task measures the rules on this many of its first texts, or on its first piece if that holds more.
SAMPLE_TEXTS = 500
REPEAT_WIDTH = 5
_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean")


def _bytes_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


BLANK = _bytes_in(b" \t\n\x0b\x0c\r")
SYMBOL = _bytes_in(b"#*$%&|<>")
LETTER = _bytes_in(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_WORDS = np.where(BLANK, 32, np.arange(256)).astype(np.uint8)
#: Line feeds separate; a space inside a line changes places with them.
_LINES = np.arange(256, dtype=np.uint8)
_LINES[[10, 32]] = 32, 10


def per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes (or words) of each text are marked."""
    return np.diff(np.append(0, np.cumsum(marked, dtype=np.int64))[offsets])


def repeated_words(codes: np.ndarray, starts: np.ndarray, width: int = REPEAT_WIDTH) -> np.ndarray:
    """How many words of each text stand in a window of ``width`` words that the
    text holds twice or more."""
    n = np.maximum(np.diff(starts) - width + 1, 0)
    at = ranges(starts[:-1], n)
    key = np.repeat(mix(np.arange(len(n))), n)
    for i in range(width):
        key = mix(key + codes[at + i].astype(np.uint64))
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    edges = np.zeros(len(codes) + 1, np.int64)
    again = at[size[group] > 1]
    edges[again] += 1
    edges -= np.bincount(again + width, minlength=len(edges))
    return per_text(np.cumsum(edges[:-1]) > 0, starts)


def text_counts(texts: pa.Array) -> Counts:
    """Counts for each text; see ``filter_quality`` for what they are."""
    data, offsets = text_bytes(texts)
    _, codes, starts = words(texts, _WORDS)
    lines, line, line_starts = words(texts, _LINES)
    filled = np.array(pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.cast(pa.string()))), 0), bool)[line]
    owner = np.repeat(np.arange(len(texts)), np.diff(line_starts))[filled]
    distinct = np.unique(owner << 32 | line[filled])
    n_lines = np.bincount(owner, minlength=len(texts))
    return {
        "n_words": np.diff(starts), "word_chars": per_text(~BLANK[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": per_text(SYMBOL[data], offsets), "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct >> 32, minlength=len(texts)),
        "n_repeat_words": repeated_words(codes, starts)}


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes texts and their counts and says which it rejects."""

    name: str
    rejects: Callable[[pa.Array, Counts], np.ndarray]


def few_letters(texts: pa.Array, counts: Counts) -> np.ndarray:
    """Under half of the characters in words are letters."""
    data, offsets = text_bytes(texts)
    return 2 * per_text(LETTER[data] & (data & 0xC0 != 0x80), offsets) < counts["word_chars"]


def one_word_over_and_over(texts: pa.Array, counts: Counts) -> np.ndarray:
    """One word makes up more than 30% of the text."""
    _, codes, starts = words(texts, _WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    pairs, size = np.unique(owner << 32 | codes, return_counts=True)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, pairs >> 32, size)
    return 10 * most > 3 * counts["n_words"]


def little_content(texts: pa.Array, counts: Counts) -> np.ndarray:
    """The text shrinks to under an eighth when compressed."""
    data, offsets = text_bytes(texts)
    return np.array([8 * len(zlib.compress(data[a:b], 1)) < b - a for a, b in zip(offsets[:-1], offsets[1:], strict=True)],
                    bool)


RULES = (
    Rule("symbols", lambda texts, c: 10 * c["n_symbols"] > c["n_words"]),
    Rule("repeated lines", lambda texts, c: 10 * c["n_dup_lines"] > 3 * c["n_lines"]),
    Rule("short words", lambda texts, c: c["word_chars"] < 2 * c["n_words"]),
    Rule("few letters", few_letters),
    Rule("one word over and over", one_word_over_and_over),
    Rule("little content", little_content),
)


class Cascade:
    """Rules in the order of rejections for their CPU time, once measured."""

    def __init__(self, rules: Sequence[Rule], sample: int = SAMPLE_TEXTS):
        self.order, self.sample = list(rules), sample
        self.seen, self.cost, self.rejected = 0, dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)

    def passes(self, texts: pa.Array, counts: Counts) -> np.ndarray:
        """Which texts no rule rejects."""
        if self.seen < self.sample:
            return self._measure(texts, counts)
        left = np.arange(len(texts))
        for rule in self.order:
            if not len(left):
                break
            left = left[~rule.rejects(texts.take(pa.array(left)), {k: v[left] for k, v in counts.items()})]
        return np.isin(np.arange(len(texts)), left)

    def _measure(self, texts: pa.Array, counts: Counts) -> np.ndarray:
        ok = np.ones(len(texts), bool)
        for rule in self.order:
            begin = time.thread_time()
            bad = rule.rejects(texts, counts)
            self.cost[rule] += time.thread_time() - begin
            self.rejected[rule] += int(bad.sum())
            ok &= ~bad
        self.seen += len(texts)
        self.order.sort(key=lambda rule: self.rejected[rule] / max(self.cost[rule], 1e-9), reverse=True)
        return ok


def _judged(rules: Sequence[Rule]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            for part in pieces(batch, "text", 4 << 20):
                texts = pc.fill_null(part["text"], "")
                counts = text_counts(texts)
                failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
                kept, good = ~failed, np.flatnonzero(~failed)
                kept[good] = cascade.passes(texts.take(pa.array(good)), {k: v[good] for k, v in counts.items()})
                del counts["n_lines"]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, counts.values()), pa.array(failed), pa.array(kept)],
                    ["doc_id", *counts, "base_failed", "kept"])
    return rows


def filter_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts and a verdict for every row of ``docs`` (doc_id, text).

    Words are runs of non-space characters.  ``word_chars`` counts the characters
    in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in five-word
    windows that the text holds twice or more.  ``base_failed``: fewer than ten
    words, or over 20% of them in repeated windows.  ``kept``: neither that nor a
    rule rejects the text.  A null text counts as empty and fails.  Repeated rows
    and rows without a doc_id are judged like all others.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_judged(tuple(rules)), _SCHEMA)
