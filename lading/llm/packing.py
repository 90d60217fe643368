"""Packing examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments (pieces of examples, each with
its own attention block) and loss-bearing tokens.  Each piece is a vector of
what it needs of the three, each sequence a vector of what is left.  The next
piece is the one with the largest dot product of the two among those that fit,
so a sequence short of segments takes long pieces and one short of loss tokens
takes prompts.  If none fits, a piece is cut to fill the rest.

Every task packs its own documents, and no row is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.arrow_text import pieces, returning_memory
from lading.llm.tokens import encoder
from lading.session import ship_package

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "`offset` long, loss_tokens long")
#: Pieces that wait for a place; packing starts when so many are there.
POOL = 2048
#: Bytes of text whose ids are held at once, besides those of waiting pieces.
TOGETHER = 2 << 20


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


class Packer:
    """Places pieces ``(example, start, length)`` in sequences."""

    def __init__(self, limits: Limits, first_sequence: int) -> None:
        self.limits, self.sequence = limits, first_sequence
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.examples: list = []
        self.starts = self.needs = None
        self._set(np.zeros(0, np.int64), np.zeros((0, 3), np.int64))

    def _set(self, starts: np.ndarray, needs: np.ndarray) -> None:
        self.starts, self.needs = starts, needs

    def add(self, examples: list, needs: np.ndarray) -> None:
        self.examples += examples
        self._set(np.append(self.starts, np.zeros(len(examples), np.int64)), np.concatenate([self.needs, needs]))

    def pack(self, until: int) -> Iterator[tuple]:
        """Fill sequences until at most ``until`` pieces wait; yields
        ``(example, start, length, loss tokens, sequence, offset)``."""
        waiting = np.ones(len(self.examples), bool)
        while (count := int(waiting.sum())) > until:
            left = self.room.copy()
            while count and left[0] and left[1]:
                fits = waiting & (self.needs <= left).all(1)
                if fits.any():
                    match = np.where(fits, self.needs @ (left / self.room / self.room), -1.0)
                    i = int(match.argmax())
                    take = self.needs[i].copy()
                    waiting[i] = False
                    count -= 1
                else:
                    i, take = self._cut(waiting, left)
                    if i is None:
                        break
                yield self.examples[i], int(self.starts[i]), int(take[0]), int(take[2]), self.sequence, int(
                    self.room[0] - left[0])
                self.starts[i] += take[0]
                self.needs[i] -= take * [1, 0, 1]
                left -= take
            self.sequence += 1
        self.examples = [e for e, w in zip(self.examples, waiting, strict=True) if w]
        self._set(self.starts[waiting], self.needs[waiting])

    def _cut(self, waiting: np.ndarray, left: np.ndarray) -> tuple[int | None, np.ndarray | None]:
        """The longest piece, cut to what is left.  Tokens without loss come
        first in an example, so a full sequence can still take those."""
        quiet = self.needs[:, 0] - self.needs[:, 2]
        most = np.where(waiting, np.minimum(np.minimum(quiet + left[2], self.needs[:, 0]), left[0]), 0)
        best = int(np.where(most == most.max(), self.needs[:, 0], -1).argmax())
        if most[best] <= 0:
            return None, None
        return best, np.array([most[best], 1, max(most[best] - quiet[best], 0)])


def _packed_rows(tokenizer_json: str, end_id: int, limits: Limits):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]

    def batch_of(placed: Iterator[tuple]) -> pa.RecordBatch:
        rows = [(doc, start, n, zlib.crc32(ids[start:start + n]), len(ids), sequence, offset, loss)
                for (doc, ids), start, n, loss, sequence, offset in placed]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * len(names))], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        coder = encoder(tokenizer_json)
        for batch in batches:
            for part in pieces(batch, "text", TOGETHER):
                ids, bounds = coder.encode(part["text"], end_id)
                ids = ids.astype("<u4")
                prompts, ends = coder.encode(part["prompt"])
                quiet = np.diff(ends)
                if len(prompts):
                    whole = [np.concatenate([prompts[a:b], ids[c:d]]).astype("<u4") for a, b, c, d in zip(
                        ends, ends[1:], bounds, bounds[1:], strict=False)]
                else:
                    whole = np.split(ids, bounds[1:-1])
                sizes = np.diff(bounds) + quiet
                packer.add(list(zip(part["doc_id"].to_pylist(), whole, strict=True)),
                           np.stack([sizes, np.ones_like(sizes), sizes - quiet], 1))
                if len(packer.examples) >= POOL:
                    yield batch_of(packer.pack(POOL // 2))
        coder.forget()  # the process waits for later tasks, which may be of another kind
        yield batch_of(packer.pack(0))
    return rows


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 0, limits: Limits = Limits()) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text, and maybe prompt) into
    sequences; one row per piece.

    An example is the ids of its prompt, which bear no loss, then those of its
    text and ``end_id``, which do.  Null texts and prompts are empty.  A piece
    is ``length`` ids from ``start`` of its example's ``doc_tokens``, placed at
    ``offset`` of sequence ``sequence_id``.  Pieces of a sequence leave no gap;
    what is missing at its end is padding.  Repeated rows are packed each.
    """
    ship_package(docs.sparkSession)
    prompt = F.col("prompt") if "prompt" in docs.columns else F.lit(None)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", prompt.cast("string").alias("prompt"))
    return rows.mapInArrow(returning_memory(_packed_rows(tokenizer_json, end_id, limits)), _PIECES)
