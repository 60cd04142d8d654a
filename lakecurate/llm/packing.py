"""Packs documents of tokens into training sequences of a fixed length.

Long documents are cut into pieces, and how many pieces there are of each
length is all that the choice of sequences depends on. A sequence starts with
the longest piece left; sums of single, pair and triple lengths are looked up
for one that fills the rest exactly, and where none does, the piece that fits
best goes in first. Each choice is applied as often as the counts allow, so
the plan has a size that depends on the sequence length alone, and every
piece finds its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.bpe import tokenizer_file
from lakecurate.llm.pieces import binary_array, piece_encoder
from lakecurate.llm.scan import buffers, written

#: Bytes of text encoded at once, and more pieces than any length has.
TEXT_BYTES, RANKS = 4 << 20, 1 << 44


def cut(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text with ``end_id`` after them, in pieces of at most ``capacity`` ids.

    Returns the id column, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). Only longer documents are cut; their first piece takes what is
    left over. A null or empty text gives one piece with the end id alone, and
    repeated rows give pieces each.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file, a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shipped.value)
        for batch in batches:
            for row, texts in buffers(batch.column(1), TEXT_BYTES):
                ids, ends = encoder.encode(texts, end_id)
                sizes = np.diff(ends, prepend=0)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                until = sizes[doc] - (pieces[doc] - 1 - piece) * capacity
                start = np.where(piece == 0, 0, until - capacity)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(texts)).take(pa.array(doc)),
                        pa.array(piece, pa.int32()),
                        pa.array(start),
                        pa.array(until - start),
                        binary_array(ids.astype("<u4"), np.cumsum(until - start)).cast(pa.binary()),
                    ],
                    names=["id", "piece", "start", "length", "ids"],
                )

    schema = f"`{id_column}` {kind}, piece int, start long, length long, ids binary"
    return docs.select(id_column, text_column).mapInArrow(encode, schema)


class Complements:
    """Which lengths are left, and which sums two of them make."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.there = counts > 0
        lengths = np.flatnonzero(self.there)
        #: Pairs of lengths (either order) for each sum.
        self.pairs = np.bincount((lengths[:, None] + lengths[None, :]).ravel(), minlength=2 * len(counts))

    def take(self, lengths: Counter, times: int) -> None:
        for length, n in lengths.items():
            self.left[length] -= n * times
            if not self.left[length]:
                others = np.flatnonzero(self.there)
                self.pairs[others + length] -= 2
                self.pairs[2 * length] += 1
                self.there[length] = False

    def _enough(self, taken: Counter, more: tuple[int, ...]) -> bool:
        need = taken + Counter(more)
        return all(self.left[length] >= n for length, n in need.items())

    def _pair(self, taken: Counter, room: int, first: tuple[int, ...] = ()) -> tuple[int, ...] | None:
        longer = np.arange(room - 1, (room - 1) // 2, -1)
        for a in longer[self.there[longer] & self.there[room - longer]].tolist():
            if self._enough(taken, more := (*first, a, room - a)):
                return more
        return None

    def filling(self, taken: Counter, room: int) -> tuple[int, ...] | None:
        """One, two or three lengths left that add up to ``room``, the longest first."""
        if self._enough(taken, (room,)):
            return (room,)
        if room > 1 and self.pairs[room] and (found := self._pair(taken, room)):
            return found
        first = np.arange(room - 2, (room - 1) // 3, -1)
        for a in first[self.there[first] & (self.pairs[room - first] > 0)].tolist() if room > 2 else []:
            if found := self._pair(taken, room - a, (a,)):
                return found
        return None

    def best_fit(self, taken: Counter, room: int) -> int:
        """The longest length left that fits; 0 if none does."""
        for length in np.flatnonzero(self.there[: room + 1])[::-1].tolist():
            if self.left[length] > taken[length]:
                return length
        return 0


@dataclass
class Plan:
    """Where pieces go: those of one length and a run of ranks share an offset in consecutive sequences."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their ranks (from 0) among all of their length."""
        run = np.searchsorted(self.length * RANKS + self.rank, length * RANKS + rank, side="right") - 1
        return self.sequence[run] + rank - self.rank[run], self.offset[run]


def plan(counts: np.ndarray) -> Plan:
    """Chooses sequences for ``counts[n]`` pieces of n tokens each, up to n = capacity."""
    capacity, index = len(counts) - 1, Complements(counts)
    runs, sequences, used = [], 0, np.zeros_like(counts)
    while (longest := index.best_fit(Counter(), capacity)) > 0:
        chosen, room = [longest], capacity - longest
        while room:
            taken = Counter(chosen)
            if found := index.filling(taken, room):
                chosen += found
                break
            if not (length := index.best_fit(taken, room)):
                break
            chosen.append(length)
            room -= length
        taken = Counter(chosen)
        times = min(int(index.left[length]) // n for length, n in taken.items())
        index.take(taken, times)
        offset = 0
        for length in chosen:
            runs.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    runs.sort()
    columns = np.array(runs, dtype=np.int64).reshape(-1, 4).T
    return Plan(*columns, sequences)


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row, so that rows fill sequences of ``capacity``.

    Lengths lie between 1 and ``capacity``. Rows of one sequence lie side by side from
    offset 0, and few sequences are used; equal rows are placed each on its own, and an
    empty table stays empty. The rows are stored once in the session's shared folder,
    since their places depend on all of them; so leave out columns that are not needed.
    """
    spark = pieces.sparkSession
    inner = {c: f"c{i}" for i, c in enumerate(pieces.columns)}
    rows = pieces.toDF(*inner.values()).withColumns({"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    rows, length = written(spark, rows, "pieces"), inner[length_column]
    per_task = written(spark, rows.groupBy(length, "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    # At most one row per possible length reaches the driver.
    found = per_task.groupBy(length).agg(F.sum("n").alias("n")).toPandas()
    if len(found) and not found[length].between(1, capacity).all():
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[found[length].to_numpy(dtype=np.int64)] = found["n"].to_numpy()
    chosen = plan(counts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = chosen.places(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy(length).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select(length, "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # Pieces of one length are numbered task by task: no task gathers more than one of the first pass wrote.
    in_task = F.row_number().over(Window.partitionBy(length, "task").orderBy("row")) - 1
    placed = rows.join(before, [length, "task"]).withColumn("place", place(F.col(length), F.col("before") + in_task))
    return placed.select(*[F.col(i).alias(c) for c, i in inner.items()], "place.sequence_id", "place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, joined from its pieces: ``sequence_id``, ``length``, ``ids``.

    ``packed`` holds the rows of ``cut``, placed by ``pack``.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
    return joined.select("sequence_id", "length", F.aggregate("parts.ids", F.lit(b""), lambda ids, more: F.concat(ids, more)).alias("ids"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 1024 tokens; a checksum stands for the ids of each piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = cut(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=1024)
