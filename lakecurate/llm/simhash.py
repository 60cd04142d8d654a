"""Near duplicates by SimHash, found through the anchors of a covering code.

The 64 bits of a fingerprint are read as three words of the binary Golay code
(23, 23 and 18 bits, the last one padded with zeros). The code covers all
words: each lies within ``RADIUS`` bits of exactly one anchor. If two
fingerprints differ in at most ``t`` bits, the anchor of one is within
``RADIUS`` plus those bits of the other. So every distinct fingerprint is filed
under its own anchor, looks for others under every anchor in reach, and exact
bit distances decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.scan import buffers, written
from lakecurate.operators.graph import connected_components

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
#: Every 23-bit word lies this close to exactly one codeword.
RADIUS = 3
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: (lowest bit, bits) of the three code words in a fingerprint.
PARTS = ((0, 23), (23, 23), (46, 18))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator; words of a codeword's coset share theirs."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=4)
def error_patterns(extra: int) -> np.ndarray:
    """By syndrome, what turns a word into each anchor within ``RADIUS + extra`` bits, nearest first; -1 fills up."""
    words = np.array([sum(1 << b for b in c) for n in range(RADIUS + extra + 1) for c in combinations(range(23), n)])
    syndromes = _syndromes(words)
    order = np.argsort(syndromes, kind="stable")
    syndromes, words = syndromes[order], words[order]
    place = np.arange(len(words)) - np.searchsorted(syndromes, syndromes)
    out = np.full((2048, place.max() + 1), -1)
    out[syndromes, place] = words
    return out


def anchors(prints: np.ndarray, distance: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(positions in ``prints``, anchors): every anchor that a fingerprint within ``distance`` bits may be filed under.

    Differing bits are shared out over the three code words: one word takes
    them all, or several take a part each.
    """
    words = [(prints >> np.uint64(at)).astype(np.int64) & ((1 << n) - 1) for at, n in PARTS]
    syndromes = [_syndromes(w) for w in words]
    rows, found = [], []
    for shares in product(range(distance + 1), repeat=len(PARTS)):
        # A word that takes part of the bits leaves its own anchor; larger single shares include smaller ones.
        moved = sum(s > 0 for s in shares)
        if sum(shares) != (distance if moved else 0):
            continue
        row, code = np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64)
        for i, (word, syndrome, share) in enumerate(zip(words, syndromes, shares)):
            errors = error_patterns(share)[syndrome[row]]
            errors = errors[:, 1:] if share else errors[:, :1]
            at, which = np.nonzero(errors >= 0)
            row = row[at]
            code = code[at] | ((word[row] ^ errors[at, which]) >> 11) << (12 * i)
        rows.append(row)
        found.append(code)
    return np.concatenate(rows), np.concatenate(found)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the XXH64 bits of all word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - span].tolist(), ends[span:].tolist())]
    packed, counts = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), np.zeros(64, dtype=np.int64)
    for i in range(0, len(packed), 1 << 16):
        counts += np.unpackbits(packed[i : i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def linked_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (print, other) of the distinct fingerprints in ``prints`` that differ in few bits."""

    def deal(distance: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows, 2048):
                    values = batch.column(0).slice(i, 2048).to_numpy()
                    rows, codes = anchors(values.view(np.uint64), distance)
                    yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(values[rows])], names=["anchor", "print"])

        return run

    filed = prints.mapInArrow(deal(0), "anchor long, print long").withColumnRenamed("print", "other")
    sought = prints.mapInArrow(deal(max_distance), "anchor long, print long")
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_distance
    both = (sought["anchor"] == filed["anchor"]) & (F.col("print") < F.col("other")) & near
    return sought.join(filed, both).select("print", "other")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Fingerprint and near-duplicate group of every text.

    Returns one row per input row: the id column, ``print`` (64 bits as a
    long) and ``component_id``, the smallest id of the texts that are linked to
    it directly or over others. Texts are linked if their fingerprints differ
    in at most ``max_distance`` bits. Null, empty and blank texts have
    fingerprint 0 and are linked like any other; repeated rows stay repeated;
    null ids are no candidates for the smallest id. Copies never form pairs:
    only distinct fingerprints are compared.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in buffers(batch.column(1)):
                prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(prints.view(np.int64))], names=["id", "print"]
                )

    spark = docs.sparkSession
    printed = written(spark, docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, print long"), "fingerprints")
    prints = printed.groupBy("print").agg(F.min("id").alias("least"))
    links = written(spark, linked_prints(prints.select("print"), max_distance), "fingerprint-links")
    edges = links.select("print", F.col("other").alias("key")).unionByName(
        links.select(F.col("other").alias("print"), F.col("other").alias("key"))
    )
    groups = connected_components(edges, "print", "key").select(F.col("entity").alias("print"), "component")
    grouped = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.select("print", "component").join(least, "component").select("print", "component_id")
    return printed.join(named, "print").select(F.col("id").alias(id_column), "print", "component_id")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
