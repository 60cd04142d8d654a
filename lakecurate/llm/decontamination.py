"""Finds passages of benchmark items in a corpus by winnowing.

Every text is cut into ``GRAM``-word grams; of the grams in each span of
``WINDOW`` words the one with the smallest hash is its fingerprint. Two texts
that share ``WINDOW`` consecutive words therefore share a fingerprint. Corpus
fingerprints that also occur in an item are extended to the whole windows
around them, and the words of those windows are joined with the items' windows,
so what is reported rests on equal words, not on hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.scan import (
    ALPHANUMERIC,
    Words,
    are_members,
    buffers,
    gram_hashes,
    membership_bits,
    mixed,
    sliding_min,
    words_of,
    written,
)

WINDOW, GRAM = 10, 6
#: Bits of the map that holds the items' fingerprints (2 MB).
FILTER_BITS = 24


def _fingerprints(words: Words, h: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first words) of the grams that are smallest in some ``size``-word span of one text."""
    grams = gram_hashes(h, gram)
    n = len(grams)
    apart = words.text[:n] != words.text[gram - 1 :]
    grams[apart] = np.iinfo(np.uint64).max
    width = size - gram + 1
    padded = np.concatenate([np.full(width - 1, np.iinfo(np.uint64).max), grams, np.full(width - 1, np.iinfo(np.uint64).max)])
    least = sliding_min(padded.astype(np.uint64), width)
    # Smallest in a span that holds it: the largest of those spans' minima equals it.
    most = ~sliding_min(~least, width)
    at = np.flatnonzero((grams == most[:n]) & ~apart)
    return grams[at] ^ mixed(np.array([size], dtype=np.uint64)), at


def _window_words(words: Words, first: np.ndarray, size: int) -> list[bytes]:
    """The words of each window, lower-cased and joined by blanks."""
    data, starts, ends = words.data.tobytes(), words.starts, words.ends
    return [
        b" ".join(data[a:b] for a, b in zip(starts[i : i + size].tolist(), ends[i : i + size].tolist()))
        for i in first.tolist()
    ]


def item_windows(items: DataFrame, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct (size, window words, item) of every item, and the fingerprints of each window.

    An item of fewer than ``WINDOW`` words is one window of its own size; one
    without words has none.
    """
    kind = items.schema[item_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in buffers(batch.column(1)):
                words = words_of(texts, ALPHANUMERIC)
                if not len(words.starts):
                    continue
                h, counts = words.hashes(), np.diff(words.first)
                for size in np.unique(np.minimum(counts[counts > 0], WINDOW)).tolist():
                    gram = GRAM if size == WINDOW else size
                    prints, at = _fingerprints(words, h, size, gram)
                    whole = counts >= WINDOW if size == WINDOW else counts == size
                    first = np.arange(len(words.starts) - size + 1)
                    first = first[(words.text[first] == words.text[first + size - 1]) & whole[words.text[first]]]
                    low, high = np.searchsorted(at, first), np.searchsorted(at, first + size - gram, side="right")
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(row + words.text[first])),
                            pa.array(np.full(len(first), size, dtype=np.int32)),
                            pa.array(_window_words(words, first, size), pa.binary()),
                            pa.array([prints[a:b].view(np.int64) for a, b in zip(low, high)], pa.list_(pa.int64())),
                        ],
                        names=["item", "size", "words", "prints"],
                    )

    return items.select(item_column, text_column).mapInArrow(
        run, f"item {kind}, size int, words binary, prints array<long>"
    )


def _covered(windows: Column) -> Column:
    """Words inside the union of (first word, size) windows, sorted by first word."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("until"))

    def add(acc: Column, w: Column) -> Column:
        end = w["at"] + w["size"]
        fresh = F.greatest(F.lit(0).cast("long"), end - F.greatest(w["at"], acc["until"]))
        return F.struct((acc["total"] + fresh).alias("total"), F.greatest(acc["until"], end).alias("until"))

    return F.aggregate(windows, start, add, lambda acc: acc["total"])


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Benchmark items that each text quotes, and how many of its words they cover.

    Returns one row per input row: the id column, ``n_words``, ``n_hit``
    (words inside a window that an item has too) and ``items`` (the sorted
    distinct ids of those items, as strings). Null and word-less texts have no
    words and no hits; repeated rows stay repeated; items that repeat or share
    an id count once; an empty benchmark gives no hits. Other columns are not
    read.
    """
    spark = docs.sparkSession
    windows = written(spark, item_windows(items, item_column, item_text_column), "benchmark-windows")
    bits = membership_bits(windows.select(F.explode("prints").alias("print")), "print", FILTER_BITS)
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # at most WINDOW values
    shipped = spark.sparkContext.broadcast(bits)
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in buffers(batch.column(1)):
                words = words_of(texts, ALPHANUMERIC)
                h = words.hashes()
                found: list[list[dict]] = [[] for _ in texts]
                for size in sizes:
                    gram = GRAM if size == WINDOW else size
                    if len(h) < size:
                        continue
                    prints, at = _fingerprints(words, h, size, gram)
                    at = at[are_members(shipped.value, prints)]
                    first = np.unique((at[:, None] - np.arange(size - gram + 1)).ravel())
                    first = first[(first >= 0) & (first + size <= len(h))]
                    first = first[words.text[first] == words.text[first + size - 1]]
                    own = words.text[first]
                    for text, at_word, key in zip(
                        own.tolist(), (first - words.first[own]).tolist(), _window_words(words, first, size)
                    ):
                        found[text].append({"at": at_word, "size": size, "words": key})
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(texts)),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array(found, found_type),
                    ],
                    names=["id", "n_words", "windows"],
                )

    found_type = pa.list_(pa.struct([("at", pa.int64()), ("size", pa.int32()), ("words", pa.binary())]))
    scanned = docs.select(id_column, text_column).mapInArrow(
        run, f"id {kind}, n_words long, windows array<struct<at: long, size: int, words: binary>>"
    )
    scanned = written(spark, scanned.withColumn("row", F.monotonically_increasing_id()), "contamination")

    # Only windows around a shared fingerprint are shuffled; adaptive execution splits a frequent one.
    hits = (
        scanned.select("row", F.explode("windows").alias("w"))
        .select("row", "w.at", "w.size", "w.words")
        .join(windows.select("size", "words", F.col("item").cast("string").alias("item")).distinct(), ["size", "words"])
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set("item")).alias("items"),
            F.sort_array(F.collect_set(F.struct("at", "size"))).alias("covered"),
        )
        .select("row", "items", _covered(F.col("covered")).alias("n_hit"))
    )
    return scanned.select("row", F.col("id").alias(id_column), "n_words").join(hits, "row", "left").select(
        id_column,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document quotes, with a digest of their ids."""
    found = find_contamination(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
