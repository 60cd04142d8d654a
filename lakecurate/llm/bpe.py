"""Byte-pair encoding and decoding by forced-boundary splitting.

A merge can only join two symbols if the bytes on both sides of their seam
stand side by side inside some vocabulary token. Wherever a text has a pair of
neighbouring bytes that occurs inside no token, every encoding has a token
boundary. Texts are therefore cut there (white space first, since no token of
these vocabularies holds any), the fragments are encoded on their own, and
their ids are concatenated. The result equals that of encoding the whole text,
while repeated fragments are encoded once per worker and a very long text
never has to be merged as one piece.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.scan import buffers

#: Chunks whose ids a worker remembers, and the longest chunk that it does so for.
REMEMBERED, LONGEST = 600_000, 48
#: Fragments above this length are merged with a heap instead of a scan per merge.
LONG_FRAGMENT = 200
NO_MERGE = 1 << 40

#: Plain words, with full stops or commas after them: their pieces need no library call.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]*)")
#: How byte-level vocabularies write the UTF-8 bytes of these letters.
_PLAIN_BYTES = {
    c: "".join(chr(323 if b == 0xAD else b + 162 if b <= 0xA0 else b) for b in chr(c).encode()) for c in range(0xC0, 0x100)
}

_CONTROLS = re.compile("[\x1c-\x1f]")
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")


class ForcedSplitEncoder:
    """Encodes and decodes with a word-level BPE vocabulary in the JSON format of ``tokenizers``.

    Supports vocabularies whose normaliser and pre-tokeniser work within runs
    of non-blank characters and drop white space.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        library = Tokenizer.from_str(tokenizer_json)
        self._normal, self._split = library.normalizer, library.pre_tokenizer
        model = spec["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        added = spec.get("added_tokens", [])
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("added tokens that match anything but their exact text are not supported")
        self._added = {t["content"]: np.array([t["id"]], dtype="<u4").tobytes() for t in added}
        self._added_pattern = re.compile("|".join(map(re.escape, self._added)) or "(?!)")
        #: Byte pairs inside some token; every other pair is a certain cut.
        self._joined = {
            t[i : i + 2] for token in self._ids for t in [token.removesuffix(self._suffix)] for i in range(len(t) - 1)
        }
        self._tokens = {i: t for t, i in self._ids.items()} | {t["id"]: t["content"] for t in added}
        self._memo: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if "<" in text and self._added_pattern.search(text):
            out, at = [], 0
            for m in self._added_pattern.finditer(text):
                out += [self._encode_plain(text[at : m.start()]), self._added[m[0]]]
                at = m.end()
            return b"".join([*out, self._encode_plain(text[at:])])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # str.split() also splits at four controls that are no white space to the vocabulary.
        chunks = [c for c in _SPACES.split(text) if c] if _CONTROLS.search(text) else text.split()
        memo = self._memo
        found = list(map(memo.get, chunks))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    chunk = chunks[i]
                    ids = memo.get(chunk) or self._encode_chunk(chunk)
                    if len(chunk) <= LONGEST:
                        if len(memo) >= REMEMBERED:
                            memo.clear()
                        memo[chunk] = ids
                    found[i] = ids
        return b"".join(found)

    def _encode_chunk(self, chunk: str) -> bytes:
        if plain := _PLAIN.fullmatch(chunk):
            pieces = [p for p in (plain[1].lower().translate(_PLAIN_BYTES), plain[2]) if p]
        else:
            pieces = [p for p, _ in self._split.pre_tokenize_str(self._normal.normalize_str(chunk))]
        ids: list[int] = []
        for piece in pieces:
            ids += self._encode_piece(piece)
        return np.array(ids, dtype="<u4").tobytes()

    def _encode_piece(self, piece: str) -> list[int]:
        joined, ids, start = self._joined, [], 0
        for i in range(1, len(piece)):
            if piece[i - 1 : i + 1] not in joined:
                ids += self._merge(list(piece[start:i]))
                start = i
        last = list(piece[start:])
        last[-1] += self._suffix
        return ids + self._merge(last)

    def _merge(self, symbols: list[str]) -> list[int]:
        """Joins the neighbours of lowest rank, leftmost first, until none can be joined."""
        if len(symbols) > LONG_FRAGMENT:
            symbols = self._merge_long(symbols)
        elif len(symbols) > 1:
            rank = self._ranks.get
            ranks = [rank(pair, NO_MERGE) for pair in zip(symbols, symbols[1:])]
            while ranks and (best := min(ranks)) < NO_MERGE:
                i = ranks.index(best)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
                del ranks[i]
                if i:
                    ranks[i - 1] = rank((symbols[i - 1], symbols[i]), NO_MERGE)
                if i < len(ranks):
                    ranks[i] = rank((symbols[i], symbols[i + 1]), NO_MERGE)
        known = self._ids
        return [known[s] for s in symbols if s in known]

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The same order of merges in n log n steps."""
        n, rank = len(symbols), self._ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := rank((a, b))) is not None]
        heapq.heapify(heap)
        alive: list[str | None] = list(symbols)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if alive[i] != a or j >= n or alive[j] != b:
                continue
            alive[i], alive[j] = a + b, None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (r := rank((alive[left], alive[right]))) is not None:
                    heapq.heappush(heap, (r, left, alive[left], alive[right]))
        return [s for s in alive if s is not None]

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ``ids``, special ones included, joined by blanks."""
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> ForcedSplitEncoder:
    """One encoder per worker process, with what it remembers."""
    return ForcedSplitEncoder(tokenizer_json)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(
    docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    Returns one row per input row: the id column, ``ids`` (little-endian
    unsigned 32-bit integers) and ``decoded``. A null text counts as empty and
    gives no ids; repeated rows stay repeated; other columns are not read. The
    work is one narrow pass, so a lost task repeats alone.
    """
    id_field = docs.schema[id_column]
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shipped.value)
        for batch in batches:
            for row, texts in buffers(batch.column(1)):
                ids = [bpe.encode(t.decode("utf-8", "replace")) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(texts)),
                        pa.array(ids, pa.binary()),
                        pa.array([bpe.decode(i) for i in ids], pa.string()),
                    ],
                    names=[id_column, "ids", "decoded"],
                )

    schema = f"`{id_column}` {id_field.dataType.simpleString()}, ids binary, decoded string"
    return docs.select(id_column, text_column).mapInArrow(run, schema)


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; digests of ids and decoded text per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_and_decode(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
