"""Token ids of whole texts from the ids of their distinct word pieces.

A byte-level vocabulary never joins a word with the white space after it, so
a text is cut there, each distinct piece of a buffer is encoded once by the
``tokenizers`` library, and the ids of all pieces are gathered with numpy.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Pieces whose ids a worker remembers, and new pieces encoded in one call.
REMEMBERED, RUN = 1_000_000, 200

#: Bytes of white space that stand alone: tab, line ends and blank.
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _ends_in_wide_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end is white space of several bytes."""
    c, b, a = (data[np.maximum(ends - i, 0)] for i in (1, 2, 3))
    two = (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
    general = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    other = ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) | ((a == 0xE2) & (b == 0x81) & (c == 0x9F))
    return two | general | other | ((a == 0xE3) & (b == 0x80) & (c == 0x80))


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each slice of ``data`` up to the next of ``ends`` (both in items)."""
    offsets = np.concatenate([[0], ends]) * data.dtype.itemsize
    if offsets[-1] >= 1 << 31:
        kind, offsets = pa.large_binary(), offsets.astype(np.int64)
    else:
        kind, offsets = pa.binary(), offsets.astype(np.int32)
    return pa.Array.from_buffers(kind, len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


class PieceEncoder:
    """Encodes buffers of texts with a byte-level vocabulary."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self._library.get_vocab_size() <= 1 << 16 else "<u4")
        tokens = {i: t for t, i in self._library.get_vocab(with_added_tokens=True).items()}
        #: Byte-level vocabularies write one character per byte.
        self._bytes = np.array([len(tokens.get(i, "")) for i in range(max(tokens) + 1)])
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids = np.zeros(0, dtype=self.dtype)
        self._ends = np.zeros(1, dtype=np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        """Appends the ids of new pieces."""
        texts = [p.decode("utf-8", "replace") for p in pieces]
        # White space at the end of a text would join that of the next piece, a first word the word before it.
        alone = [not t[0].isspace() or t[-1].isspace() for t in texts]
        order = [p for p, a in zip(pieces, alone) if not a] + [p for p, a in zip(pieces, alone) if a]
        joined = [t for t, a in zip(texts, alone) if not a]
        runs = ["".join(joined[i : i + RUN]) for i in range(0, len(joined), RUN)]
        ids = [np.array(e.ids, dtype=self.dtype) for e in self._library.encode_batch_fast(runs, add_special_tokens=False)]
        flat = np.concatenate([self._ids[:0], *ids])
        ends = np.searchsorted(np.cumsum(self._bytes[flat]), np.cumsum([len(t.encode()) for t in joined])) + 1
        single = self._library.encode_batch_fast([t for t, a in zip(texts, alone) if a], add_special_tokens=False)
        rest = [np.array(e.ids, dtype=self.dtype) for e in single]
        ends = np.concatenate([ends, len(flat) + np.cumsum([len(r) for r in rest])]).astype(np.int64)
        self._known.update(zip(order, range(len(self._known), len(self._known) + len(order))))
        self._ends = np.concatenate([self._ends, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, flat, *rest])

    def encode(self, texts: list[bytes], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, where each text ends in them); ``end_id`` is put after each text."""
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        text_ends = np.cumsum([len(t) for t in texts])
        space = _SPACE[data]
        begins = np.zeros(len(data) + 1, dtype=bool)
        np.logical_and(space[1:], ~space[:-1], out=begins[1:-1])
        wide = np.flatnonzero(begins[1:-1] & (data[:-1] >= 0x80)) + 1
        begins[wide] = ~_ends_in_wide_space(data, wide)
        begins[[0, *text_ends[:-1]]] = True
        begins = np.flatnonzero(begins[:-1])
        pieces = binary_array(data, np.append(begins[1:], len(data)) if len(begins) else begins).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self._known) > REMEMBERED:
            self._forget()
        new = [p for p in distinct if p not in self._known]
        if new:
            self._learn(new)
        which = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        first = self._ends[which]
        size = self._ends[which + 1] - first
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self._ids[np.repeat(first - before[:-1], size) + np.arange(before[-1])]
        ends = before[np.searchsorted(begins, text_ends)]
        if end_id is None:
            return ids, ends
        return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)
