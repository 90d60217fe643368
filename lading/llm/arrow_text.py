"""Whole Arrow text columns as numpy arrays: words, word hashes, ragged ranges.

Python operators work on Arrow batches.  These helpers split a batch into
words without a Python object per word, so their cost is a few passes over the
bytes plus one dictionary lookup per word.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32


def byte_table(separators: str) -> np.ndarray:
    """A 256-entry table: A-Z lower-cased, ``separators`` (a regex class of
    single bytes) turned into a space, all other bytes kept."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    pattern = re.compile(separators.encode("latin-1"))
    for b in range(256):
        if pattern.fullmatch(bytes([b])):
            table[b] = SPACE
    return table


#: Words are runs of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC = byte_table(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
#: Words are runs of anything but ASCII white space.
WHITESPACE = byte_table(r"[\x20\x09-\x0D]")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column: text ``i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``; null texts are empty."""
    column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, table: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``(distinct, codes, starts)``: the distinct words of a batch, the word
    number at every position, and where each text's words start in ``codes``
    (one more entry than texts)."""
    data, offsets = text_bytes(column)
    low = table[data]
    inside = low != SPACE
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    begins = np.flatnonzero(first)
    kept = low[inside]
    cuts = np.append(np.flatnonzero(first[inside]), len(kept)).astype(np.int32)
    flat = pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                 [None, pa.py_buffer(cuts), pa.py_buffer(kept)])
    coded = flat.dictionary_encode()
    return (coded.dictionary, coded.indices.to_numpy(zero_copy_only=False),
            np.searchsorted(begins, offsets))


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every
    input bit (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, in
    one array."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def return_memory() -> None:
    """Hand free memory of this process back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def returning_memory(function: Callable) -> Callable:
    """A ``mapInArrow`` function that hands free memory back when its task ends.

    Spark keeps Python workers for later tasks, also while a job without Python
    runs; what they hold on to is missing there."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        return_memory()
    return rows


def pieces(batch: pa.RecordBatch, column: str, limit: int = 8 << 20):
    """Cut a batch between rows so that each piece holds about ``limit`` bytes
    of ``column``; a single longer text is a piece of its own."""
    _, offsets = text_bytes(batch[column])
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = max(end, at + 1)
        yield batch.slice(at, end - at)
        at = end
