"""Vectorised scanning of text columns inside Spark tasks.

Texts of one Arrow batch are joined into byte buffers of bounded size, and
words, word hashes and rolling hashes are computed for a whole buffer at once
with numpy. Hashes are polynomials over 64-bit values, so the hash of any
slice follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.session import run_folder

#: Bytes of text handled at once; a longer text forms a buffer of its own.
BUFFER_BYTES = 1 << 20

#: Bytes that end a word: blank and the controls 9 to 13.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Bytes of letters and digits once A-Z are lower case; all of UTF-8's multi-byte range counts.
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; kept and doubled as needed."""
    have = _powers.get(base)
    if have is None:
        have = np.ones(1, dtype=np.uint64)
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 1 << 64))
        have = np.concatenate([have, have * step])
    _powers[base] = have
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``slice_hashes`` derives the hash of any slice."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def slice_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices [start, end); equal bytes give equal hashes."""
    return mixed((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def gram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive values of ``h``, by their first position."""
    count = max(0, len(h) - n + 1)
    out = np.full(count, n, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + h[i : i + count]
    return mixed(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, by their first position."""
    if len(values) < width:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


@dataclass
class Words:
    """The words of a run of texts: slices of ``data`` and the text of each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray
    """``first[i]`` is the first word of text i; its last entry is the word count."""

    def hashes(self) -> np.ndarray:
        return slice_hashes(prefix_hashes(self.data), self.starts, self.ends)


def words_of(texts: list[bytes], word_bytes: np.ndarray) -> Words:
    """Lower-cases A-Z and finds the runs of ``word_bytes`` in every text."""
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = word_bytes[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, begins)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, starts, ends, text, first)


def buffers(column: pa.Array | pa.ChunkedArray, limit: int = BUFFER_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) for runs of rows of about ``limit`` bytes; null counts as empty."""
    row, run, size = 0, [], 0
    for i, value in enumerate(column.cast(pa.binary())):
        text = value.as_py() or b""
        if run and size + len(text) > limit:
            yield row, run
            row, run, size = i, [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield row, run


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in the session's shared folder and read back.

    Cuts the lineage with files that outlive any executor.
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written_for_now(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """``df`` as ``written`` gives it, and a function that removes its files once no later step reads them."""
    path = run_folder(spark, name)
    df.write.parquet(path)

    def remove() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each query inside as soon as it ends, not when the driver next frees memory.

    For jobs of many steps that store what each step gives.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def membership_bits(df: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of 2^``bits`` bits with the low bits of each value set.

    Its size is fixed, so it can be sent to every task whatever the size of
    ``df``. A test against it never misses a member and may let others pass;
    callers confirm what passes by a join.
    """
    bit = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    rows = (
        df.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, int({column} & 63))").alias("mask"))
        .groupBy("word")
        .agg(F.bit_or("mask").alias("mask"))
        .toArrow()
    )
    out = np.zeros(1 << (bits - 6), dtype=np.int64)
    out[rows["word"].to_numpy()] = rows["mask"].to_numpy()
    return out.view(np.uint64)


def are_members(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``values`` may be in the set behind ``bitmap``."""
    low = values & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1
