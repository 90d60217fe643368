"""A positional inverted index of a corpus, and phrase search for test items.

The index is a table of segments.  A segment holds some consecutive documents
of one partition: their words, and for every word the sorted positions where it
stands.  No posting is shuffled, and a lost task rebuilds its own segments.

A phrase is looked up from its rarest word: the positions of each word, less its
place in the phrase, are the starts that it allows, and the lists of starts are
intersected from the shortest on.  With some slop the words may stand that far
from their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.arrow_text import ALPHANUMERIC, pieces, returning_memory, words
from lading.session import ship_package, stored

WINDOW = 13
#: About as many window words are searched for at a time.
BLOCK_WORDS = 2_000_000
_INDEX = ("segment long, doc_ids array<bigint>, doc_starts binary, terms binary, term_starts binary, "
          "positions binary")
_HITS = "segment long, place int, items array<bigint>, spans array<struct<begin:int,end:int>>"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in pieces(batch, "text"):
            distinct, codes, starts = words(part["text"], ALPHANUMERIC)
            counts = np.bincount(codes, minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([
                pa.array([segment], pa.int64()),
                pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([starts.astype(np.int32).tobytes()], pa.binary()),
                pa.array([b" ".join(distinct.to_numpy(zero_copy_only=False))], pa.binary()),
                pa.array([np.append(0, np.cumsum(counts)).astype(np.int32).tobytes()], pa.binary()),
                pa.array([np.argsort(codes, kind="stable").astype(np.int32).tobytes()], pa.binary()),
            ], ["segment", "doc_ids", "doc_starts", "terms", "term_starts", "positions"])
            segment += 1


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text).  Words are runs of ASCII
    letters, digits and non-ASCII characters, A-Z lower-cased.  Null texts have
    no words.  The table can be searched again and again."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(docs.sparkSession, rows.mapInArrow(returning_memory(_segments), _INDEX))


def item_windows(ids: list[int], texts: list[str], width: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """``(terms, windows, owners)``: each row of ``windows`` numbers the terms
    of ``width`` consecutive words, -1 after the end of a shorter item."""
    distinct, codes, starts = words(pa.array(texts, pa.string()), ALPHANUMERIC)
    rows, owners = [], []
    for i, a, b in zip(ids, starts[:-1], starts[1:], strict=True):
        if 0 < b - a < width:
            rows.append(np.pad(codes[a:b], (0, width - (b - a)), constant_values=-1)[None])
        elif b > a:
            rows.append(np.lib.stride_tricks.sliding_window_view(codes[a:b], width))
        owners += [i] * (max(b - a - width, 0) + 1 if b > a else 0)
    windows = np.concatenate(rows) if rows else np.zeros((0, width), np.int32)
    return distinct.to_pylist(), windows.astype(np.int64), np.array(owners, np.int64)


def find_phrase(postings: list[np.ndarray], slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``(first, last)`` position of every place where the words with these
    sorted positions stand one after the other, each at most ``slop`` away from its
    place next to the rarest word."""
    rarest = min(range(len(postings)), key=lambda i: len(postings[i]))
    if slop:
        return _find_near(postings, rarest, slop)
    starts = postings[rarest] - rarest
    for own in sorted(range(len(postings)), key=lambda i: len(postings[i])):
        allowed = postings[own] - own
        at = np.minimum(np.searchsorted(allowed, starts), len(allowed) - 1)
        starts = starts[allowed[at] == starts]
    return starts, starts + len(postings) - 1


def _find_near(postings: list[np.ndarray], rarest: int, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """``find_phrase`` from the rarest word outwards: the next word is taken as
    near to the one before as it may stand, which leaves most room for the others."""
    starts = postings[rarest] - rarest
    first = last = postings[rarest]
    for i in range(rarest + 1, len(postings)):
        at = np.searchsorted(postings[i], np.maximum(last + 1, starts + i - slop))
        here = postings[i][np.minimum(at, len(postings[i]) - 1)]
        ok = (at < len(postings[i])) & (here <= starts + i + slop)
        starts, first, last = starts[ok], first[ok], here[ok]
    for i in range(rarest - 1, -1, -1):
        at = np.searchsorted(postings[i], np.minimum(first - 1, starts + i + slop), side="right") - 1
        here = postings[i][np.maximum(at, 0)]
        ok = (at >= 0) & (here >= starts + i - slop)
        starts, first, last = starts[ok], here[ok], last[ok]
    return first, last


def _merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching ``(begin, end)`` rows joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]], 1)


def _search(block, slop: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, windows, owners = block.value
        wanted = pa.array(terms, pa.binary())
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(found(row, wanted, windows, owners)), schema=schema)

    schema = pa.schema([("segment", pa.int64()), ("place", pa.int32()), ("items", pa.list_(pa.int64())),
                        ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])

    def found(row: dict, wanted: pa.Array, windows: np.ndarray, owners: np.ndarray) -> Iterator[dict]:
        starts, positions = (np.frombuffer(row[c], np.int32) for c in ("term_starts", "positions"))
        docs = np.frombuffer(row["doc_starts"], np.int32)
        have = pa.array(row["terms"].split(b" ") if len(positions) else [], pa.binary())
        known = pc.index_in(have, value_set=wanted)
        at = np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False))
        term = np.full(len(wanted) + 1, -1)
        term[known.drop_null().to_numpy(zero_copy_only=False)] = at
        numbers = term[windows]
        hits = []
        for w in np.flatnonzero(((numbers >= 0) | (windows < 0)).all(1)):
            lists = [positions[starts[t]:starts[t + 1]] for t in numbers[w][windows[w] >= 0]]
            first, last = find_phrase(lists, slop)
            place = np.searchsorted(docs, first, side="right") - 1
            ok = last < docs[place + 1]
            hits.append(np.stack([place[ok], first[ok], last[ok] + 1, np.full(ok.sum(), owners[w])], 1))
        hits = np.concatenate(hits) if hits else np.zeros((0, 4), np.int64)
        hits = hits[np.argsort(hits[:, 0], kind="stable")]
        for part in np.split(hits, np.flatnonzero(np.diff(hits[:, 0])) + 1) if len(hits) else []:
            yield {"segment": row["segment"], "place": int(part[0, 0]), "items": np.unique(part[:, 3]).tolist(),
                   "spans": [{"begin": int(a), "end": int(b)} for a, b in _merged(part[:, 1:3])]}

    return rows


def _blocks(items: DataFrame, width: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator(prefetchPartitions=True):
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1]) * width // 2
        if size >= BLOCK_WORDS:
            yield item_windows(ids, texts, width)
            ids, texts, size = [], [], 0
    yield item_windows(ids, texts, width)


def find_items(index: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = 0) -> DataFrame:
    """Where test items occur: one row per indexed document, with ``doc_id``,
    ``n_words``, ``n_hit`` (words inside an occurrence) and ``items`` (sorted
    ids, as strings, of items that occur).

    An item (item_id, text) occurs if ``width`` consecutive words of it do, or
    all its words if it has fewer.  Items without id, text or words are ignored;
    rows with the same id are one item.  The items are taken in blocks of
    bounded size, each searched in every segment.
    """
    spark = index.sparkSession
    items = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), "text")
    hits = None
    for block in _blocks(items, width):
        found = index.mapInArrow(returning_memory(_search(spark.sparkContext.broadcast(block), slop)), _HITS)
        hits = found if hits is None else hits.union(found)
    begins_later = "case when s.begin > reach.upto then s.end - s.begin else greatest(s.end - reach.upto, 0) end"
    hits = hits.groupBy("segment", "place").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")).cast("array<string>"))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
    ).select("segment", "place", "items", F.expr(
        "aggregate(spans, named_struct('upto', 0, 'n', 0L), (reach, s) -> named_struct("
        f"'upto', greatest(reach.upto, s.end), 'n', reach.n + {begins_later})).n").alias("n_hit"))
    docs = index.select("segment", "doc_ids", "doc_starts").mapInArrow(
        _documents, "segment long, place int, doc_id long, n_words long")
    return docs.join(hits, ["segment", "place"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, ids, starts in zip(*(batch[c].to_pylist() for c in ("segment", "doc_ids", "doc_starts")),
                                        strict=True):
            n = np.diff(np.frombuffer(starts, np.int32)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(n), segment)), pa.array(np.arange(len(n), dtype=np.int32)),
                pa.array(ids, pa.int64()), pa.array(n)], ["segment", "place", "doc_id", "n_words"])


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``find_items`` for whole documents, with ``contaminated``: a twentieth or
    more of a document's words stand in passages of the items."""
    return find_items(build_index(docs), items).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
