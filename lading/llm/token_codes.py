"""Token ids in directly addressable codes, stored as Parquet rows.

An id is cut into chunks of a few bits.  The first level holds the lowest chunk
of every id; a bitmap says which ids go on, and the next level holds the next
chunk of those alone.  A directory of bit counts gives an id's place in the next
level at once, so any token is read without decoding its neighbours, and small
ids take little space.

One row of the file table is a block of consecutive documents::

    part, block      where the block stands: ascending doc_id over both
    before           tokens before the block in its part
    doc_ids          the documents, and doc_lengths their token counts
    codes            the ids: see ``encode_codes``
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lading.llm.arrow_text import pieces
from lading.llm.tokens import encoder
from lading.session import ship_package

MAGIC = b"DAC1"
#: Positions that share one count in the directory.
STRIDE = 512
_FILE = "part int, block int, before long, doc_ids array<bigint>, doc_lengths array<bigint>, codes binary"


def encode_codes(ids: np.ndarray) -> bytes:
    """Magic, then for each level (8 bits of the ids): its length as 4 bytes,
    the chunks, the bitmap of ids that go on, and the count of set bits before
    every ``STRIDE``-th position as 4 bytes each.  All little-endian; a length
    of 0 ends the levels."""
    out, ids = [MAGIC], ids.astype(np.uint32)
    while len(ids):
        more = ids > 255
        counts = np.add.reduceat(more, np.arange(0, len(ids), STRIDE), dtype=np.uint32)
        out += [np.uint32(len(ids)).tobytes(), ids.astype(np.uint8).tobytes(),
                np.packbits(more, bitorder="little").tobytes(),
                (np.cumsum(counts, dtype=np.uint32) - counts).tobytes()]
        ids = ids[more] >> np.uint32(8)
    return b"".join([*out, bytes(4)])


class Codes:
    """Reads ``encode_codes``: a token, or any run of tokens."""

    def __init__(self, data: bytes) -> None:
        if data[:4] != MAGIC:
            raise ValueError("not a block of token codes")
        self.levels, at = [], 4
        while n := int.from_bytes(data[at:at + 4], "little"):
            bits, marks = -(-n // 8), -(-n // STRIDE)
            self.levels.append((np.frombuffer(data, np.uint8, n, at + 4),
                                np.frombuffer(data, np.uint8, bits, at + 4 + n),
                                np.frombuffer(data[at + 4 + n + bits:at + 4 + n + bits + 4 * marks], np.uint32)))
            at += 4 + n + bits + 4 * marks

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for shift, (chunks, bits, marks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * shift
            if not bits[i // 8] >> i % 8 & 1:
                break
            i = self._before(bits, marks, i)
        return value

    @staticmethod
    def _before(bits: np.ndarray, marks: np.ndarray, i: int) -> int:
        """Set bits before position ``i``."""
        near = bits[i // STRIDE * STRIDE // 8:i // 8 + 1].copy()
        near[-1] &= (1 << i % 8) - 1
        return int(marks[i // STRIDE]) + int(np.bitwise_count(near).sum())

    def run(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``."""
        out = np.zeros(max(end - start, 0), np.uint32)
        places = np.arange(len(out))
        for shift, (chunks, bits, marks) in enumerate(self.levels):
            if start >= end:
                break
            out[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * shift)
            more = np.unpackbits(bits[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start] > 0
            places, n = places[more], int(more.sum())
            start = self._before(bits, marks, start)
            end = start + n
        return out


def _write_rows(tokenizer_json: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        encode = encoder(tokenizer_json).encode
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids, bounds = encode(piece["text"], end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before], pa.int64()),
                    pa.array([piece["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(bounds)], pa.list_(pa.int64())),
                    pa.array([encode_codes(ids)], pa.binary())],
                    ["part", "block", "before", "doc_ids", "doc_lengths", "codes"])
                block, before = block + 1, before + len(ids)
    return rows


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (doc_id, text), end each document with
    ``end_id``, and write the blocks to ``path`` in ascending doc_id order (null
    first, equal ids in the order of their texts).  Null texts are empty.

    ``tokenizer_json`` is the content of a ``tokenizers`` file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_write_rows(tokenizer_json, end_id), _FILE).write.parquet(path))


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, before, ids, lengths, data = (batch[c][row].as_py() for c in (
                "part", "before", "doc_ids", "doc_lengths", "codes"))
            codes = Codes(data)
            tokens = codes.run(0, len(codes)).astype("<u4")
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(tokens[e - n:e]) for n, e in zip(lengths, ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), part, np.int32)), pa.array(ids, pa.int64()),
                pa.array(before + ends - lengths), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document: ``doc_id``, ``start``
    (tokens of all documents before it), ``n_tokens`` and ``ids_crc32`` (of its
    ids as little-endian 4-byte integers)."""
    ship_package(spark)
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum(F.aggregate(
        "doc_lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("tokens"))
    # one row for each part: few, however many documents there are
    offsets = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("offset"))
    docs = files.mapInArrow(_read_rows, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
