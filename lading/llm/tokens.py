"""Token ids of whole text columns with a ``tokenizers`` file.

A corpus repeats its words, and a byte-level vocabulary never merges across
words.  So a batch is cut where the tokenizer's own splitting must cut as
well, every distinct piece is encoded once, and the ids are put together with
numpy.  The result equals encoding each text in one call.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lading.llm.arrow_text import pieces, ranges, return_memory, text_bytes

#: Bytes of text encoded at once; the arrays needed for it are many times larger.
SLICE = 1 << 20

#: How byte-level vocabularies write bytes: printable ones as themselves, the
#: others as the characters from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: b for b in _PRINTABLE} | {
    b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _safe_cuts(data: np.ndarray, starts: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Byte positions where no token can reach across.

    White space after a visible character always starts a new piece, and so
    does a punctuation mark (a byte set in ``marks``) after a letter, and the
    text after a single line break.  Where a neighbour may be Unicode white
    space nothing is cut.
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        ascii_letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        latin = np.zeros(n, bool)
        latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        visible = ((data > 32) & (data < 127)) | latin
        letter = ascii_letter | latin
        blank = (data == 32) | (data == 10)
        cut[1:n] = blank[1:] & visible[:-1]
        cut[1:n] |= marks[data[1:]] & letter[:-1]
        begins = ((data > 32) & (data < 127)) | (data == 0xC3)
        cut[2:n] |= begins[2:] & (data[1:-1] == 10) & visible[:-2]
    cut[starts] = True
    cut[n] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes Arrow text columns; remembers up to ``remember`` pieces."""

    def __init__(self, tokenizer_json: str, remember: int = 400_000) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not spec.get("normalizer")
                         and spec["model"]["type"] == "BPE")
        # an apostrophe may belong to the letters after it, and a special token
        # is read before the text is split
        kept_whole = "'" + "".join(t["content"] for t in spec.get("added_tokens", []))
        self.marks = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in kept_whole
                               for b in range(256)])
        self.remember = remember
        self.forget()

    def forget(self) -> None:
        """Drop all remembered pieces, and the memory they take."""
        self.slots: dict[bytes, int] = {}
        self.lengths, self.flat, self.used = np.zeros(1 << 16, np.int32), np.zeros(1 << 18, np.uint32), 0
        self.starts = np.zeros(1 << 16, np.int64)

    def _ids(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8")
        if text[text[:1] == " ":].isalpha():
            written = piece.decode("latin-1").translate(_BYTE_CHARS)
            return [t.id for t in self.tokenizer.model.tokenize(written)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, new: list[bytes]) -> None:
        ids = [self._ids(p) for p in new]
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter((x for i in ids for x in i), np.uint32, int(lengths.sum()))
        at = len(self.slots)
        while at + len(new) > len(self.lengths):
            self.lengths, self.starts = np.resize(self.lengths, 2 * len(self.lengths)), np.resize(self.starts, 2 * len(self.starts))
        while self.used + len(flat) > len(self.flat):
            self.flat = np.resize(self.flat, 2 * len(self.flat))
        self.lengths[at:at + len(new)] = lengths
        self.starts[at:at + len(new)] = self.used + np.cumsum(lengths) - lengths
        self.flat[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        self.slots.update(zip(new, range(at, at + len(new)), strict=True))

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of text ``i`` are
        ``ids[offsets[i]:offsets[i + 1]]``, followed by ``end_id`` if given.
        Null and empty texts have no other ids."""
        if not self.by_piece:
            return self._encode_whole(column, end_id)
        parts = [self._encode_slice(part["text"]) for part in pieces(
            pa.RecordBatch.from_arrays([column], ["text"]), "text", SLICE)]
        sizes = np.concatenate([np.zeros(1, np.int64), *[np.diff(bounds) for _, bounds in parts]])
        return _with_end(np.concatenate([np.zeros(0, np.uint32), *[ids for ids, _ in parts]]), np.cumsum(sizes), end_id)

    def _encode_slice(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(column)
        cuts = _safe_cuts(data, offsets[:-1], self.marks)[: len(data) and None]
        units = pa.Array.from_buffers(pa.binary(), max(len(cuts) - 1, 0), [
            None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = units.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.slots) + len(distinct) > self.remember:
            self.forget()
        if new := [p for p in distinct if p not in self.slots]:
            self._learn(new)
        slot = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))
        slot = slot[coded.indices.to_numpy(zero_copy_only=False)] if len(slot) else slot
        starts, lengths = self.starts[slot], self.lengths[slot].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(lengths)])
        bounds = before[np.searchsorted(cuts, offsets)] if len(data) else np.zeros(len(offsets), np.int64)
        return self.flat[ranges(starts, lengths)], bounds

    def _encode_whole(self, column: pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.asarray(self.tokenizer.encode(t or "", add_special_tokens=False).ids, np.uint32)
               for t in column.to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
        return _with_end(np.concatenate([np.zeros(0, np.uint32), *ids]), bounds, end_id)


def _with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    if end_id is None:
        return ids, bounds
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


_ENCODERS: dict[int, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """The process's encoder for a tokenizer, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(tokenizer_json)
        return_memory()  # reading the file takes more than the tokenizer keeps
    return _ENCODERS[key]
