"""Removes long byte strings that a corpus holds more than once.

A suffix array brings equal strings side by side by sorting all suffixes. Here
only suffixes at anchors are sorted: in every string of ``length`` bytes the
half-length gram with the smallest hash is its anchor, so equal strings have
equal anchors, and consecutive strings mostly share one. Anchored blocks are
dealt to ranges of their leading gram by sampled splitters, each range is
sorted, and a block that equals a neighbour is repeated as a whole. Of a block
that one buffer of texts holds many times, two go to its range; the others are
known to be repeated and are spread over all ranges. Blocks that
share the gram but not the rest, and those on either side of a splitter, are
compared again string by string in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.scan import (
    _INVERSE,
    are_members,
    buffers,
    membership_bits,
    mixed,
    powers,
    prefix_hashes,
    slice_hashes,
    sliding_min,
    written,
)

LENGTH = 200
#: Low bits that give an anchor's place in its buffer; the others compare grams.
PLACE = np.uint64((1 << 28) - 1)
SIGN = np.uint64(1 << 63)
#: Bits of the maps of blocks to compare again (16 MB) and of texts with repeats (8 MB).
BLOCK_BITS, TEXT_BITS = 27, 26
#: Splitters come from about this many texts.
SAMPLED_TEXTS = 4000


class Blocks:
    """Runs of ``length``-byte strings with one anchor, over the texts of a buffer."""

    def __init__(self, texts: list[bytes], length: int):
        data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        if len(data) > int(PLACE):
            raise ValueError("texts of 256 MB and more are not supported")
        n, gram = len(data), length // 2
        self.length, self.prefix = length, prefix_hashes(data)
        sizes = np.array([len(t) for t in texts])
        begins = np.cumsum(sizes + 1) - sizes - 1
        long_enough = sizes >= length
        step = np.zeros(n + 1, dtype=np.int64)
        step[begins[long_enough]] += 1
        step[(begins + sizes - length + 1)[long_enough]] -= 1
        at = np.flatnonzero(np.cumsum(step))
        if not len(at):
            self.first = self.last = self.text = self.offset = at
            self.gram = self.whole = at.astype(np.uint64)
            return
        grams = mixed((self.prefix[gram:] - self.prefix[:-gram]) * powers(_INVERSE, n + 1)[: n - gram + 1])
        placed = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        anchor = (sliding_min(placed, length - gram + 1)[at] & PLACE).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(at) != 1)]))
        self.first, self.last = at[new], at[np.append(new[1:], len(at)) - 1]
        self.gram = grams[anchor[new]]
        self.whole = slice_hashes(self.prefix, self.first, self.last + length)
        self.text = np.searchsorted(begins, self.first, side="right") - 1
        self.offset = begins[self.text]


def _request(key: np.ndarray, first: np.ndarray) -> np.ndarray:
    return mixed(key.astype(np.int64).view(np.uint64) + first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _two_copies(keys: np.ndarray, seen: dict[int, int]) -> list[int]:
    """Rows whose text a task meets for the first or second time; more would show nothing new."""
    fresh = []
    for i, key in enumerate(keys.tolist()):
        seen[key] = seen.get(key, 0) + 1
        if seen[key] <= 2:
            fresh.append(i)
    return fresh


def _known(whole: np.ndarray) -> np.ndarray:
    """Which blocks have two equal ones before them."""
    order = np.argsort(whole, kind="stable")
    ordered = whole[order]
    out = np.zeros(len(whole), dtype=bool)
    out[order] = np.arange(len(whole)) - np.searchsorted(ordered, ordered) >= 2
    return out


class Ranges:
    """Deals (gram, rest) pairs to ranges; equal pairs always share one.

    A gram so frequent that several splitters fall on it is spread over their
    ranges by the hash of the rest.
    """

    def __init__(self, sampled: np.ndarray, n: int):
        sampled = np.sort(sampled)
        self.splitters = sampled[np.linspace(0, len(sampled), n, endpoint=False).astype(int)[1:]] if len(sampled) else sampled

    def of(self, gram: np.ndarray, rest: np.ndarray) -> np.ndarray:
        low = np.searchsorted(self.splitters, gram, side="left")
        ways = np.searchsorted(self.splitters, gram, side="right") - low + 1
        share = (rest >> np.uint64(32)) * ways.astype(np.uint64) >> np.uint64(32)
        return low + np.where(ways > 1, share.astype(np.int64), 0)


def _signed(gram: np.ndarray) -> np.ndarray:
    """Grams as signed numbers in the same order, so that a sorted range has its splitters' grams at its ends."""
    return (gram ^ SIGN).view(np.int64)


def _ordered(df: DataFrame, n: int) -> DataFrame:
    """Sorted ranges; rows without a gram come last."""
    dealt = df.repartitionById(n, F.col("range").cast("int")).drop("range")
    return dealt.sortWithinPartitions(F.col("gram").asc_nulls_last(), "whole")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Sorted rows, whether each equals a neighbour, and whether it shares only the gram with one.

    The first and the last row always count as the latter, since their other
    neighbour is in another range.
    """
    held, before = None, (False, True)
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if not rows.num_rows:
            continue
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        gram, whole = (rows[c].to_numpy() for c in ("gram", "whole"))
        same = gram[1:] == gram[:-1]
        equal = same & (whole[1:] == whole[:-1])
        seam = same & ~equal
        n = len(gram) - 1
        if n:
            yield rows.slice(0, n), equal | np.append(before[0], equal)[:n], seam | np.append(before[1], seam)[:n]
            before = (bool(equal[-1]), bool(seam[-1]))
        held = rows.slice(n)
    if held is not None:
        yield held, np.array([before[0]]), np.array([True])


def repeated_spans(docs: DataFrame, text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """(text key, sorted strings' first and last start) of all repeated strings of ``length`` bytes.

    The key is ``xxhash64`` of the text, so copies of a text share their row.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text")).where(
        F.octet_length("text") >= length
    )

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, run in buffers(batch.column(1)):
                gram = Blocks(run, length).gram
                picked = np.random.default_rng(len(gram)).random(len(gram)) < 1 / 16
                yield pa.RecordBatch.from_arrays([pa.array(gram[picked].view(np.int64))], names=["gram"])

    share = min(1.0, SAMPLED_TEXTS / max(1, docs.count()))
    sampled = texts.sample(share, seed=7).mapInArrow(sample, "gram long").toArrow()["gram"].to_numpy().view(np.uint64)
    by_block = spark.sparkContext.broadcast(Ranges(sampled, ranges))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            for row, run in buffers(batch.column(1)):
                keys = batch.column(0).slice(row, len(run)).to_numpy()
                fresh = _two_copies(keys, seen)
                found = Blocks([run[i] for i in fresh], length)
                own = keys[fresh][found.text] if fresh else keys[:0]
                known, first = _known(found.whole), found.first - found.offset
                spread = (_request(own, first) % np.uint64(ranges)).astype(np.int64)
                dealt = np.where(known, spread, by_block.value.of(found.gram, found.whole))
                gram = pa.array(_signed(found.gram), pa.int64(), mask=known)
                columns = [found.whole.view(np.int64), own, first, found.last - found.offset]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(dealt, pa.int64()), gram, *(pa.array(c, pa.int64()) for c in columns)],
                    names=["range", "gram", "whole", "key", "first", "last"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, left = iter(batches), []

        def unknown() -> Iterator[pa.RecordBatch]:
            """The rows to compare, which come first."""
            for batch in batches:
                n = batch.num_rows - batch.column("gram").null_count
                yield batch.slice(0, n)
                if n < batch.num_rows:
                    left.append(batch.slice(n))
                    return

        def known() -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
            for batch in chain(left, batches):
                yield pa.Table.from_batches([batch]), np.ones(batch.num_rows, dtype=bool), np.zeros(batch.num_rows, dtype=bool)

        for rows, equal, seam in chain(_neighbours(unknown()), known()):
            keep = equal | seam
            rows = rows.filter(pa.array(keep))
            request = _request(rows["key"].to_numpy(), rows["first"].to_numpy()).view(np.int64)
            out = pa.table(
                {
                    "key": rows["key"],
                    "first": rows["first"],
                    "last": rows["last"],
                    "gram": rows["gram"],
                    "repeated": pa.array(equal[keep]),
                    "request": pa.array(request, mask=~seam[keep]),
                }
            )
            yield from out.combine_chunks().to_batches()

    schema = "range long, gram long, whole long, key long, first long, last long"
    compared = _ordered(texts.mapInArrow(blocks, schema), ranges).mapInArrow(
        compare, "key long, first long, last long, gram long, repeated boolean, request long"
    )
    compared = written(spark, compared, "repeated-blocks")
    again = compared.where("request is not null")
    requests = again.select(F.explode(F.array("request", F.shiftrightunsigned("request", 32))).alias("bit"))
    wanted = spark.sparkContext.broadcast(membership_bits(requests, "bit", BLOCK_BITS))
    share = min(1.0, 100_000 / max(1, again.count()))
    sampled = again.select("gram").sample(share, seed=7).toArrow()["gram"].to_numpy().view(np.uint64) ^ SIGN
    by_string = spark.sparkContext.broadcast(Ranges(sampled, ranges))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            for row, run in buffers(batch.column(1)):
                keys = batch.column(0).slice(row, len(run)).to_numpy()
                fresh = _two_copies(keys, seen)
                found = Blocks([run[i] for i in fresh], length)
                own = keys[fresh][found.text] if fresh else keys[:0]
                request = _request(own, found.first - found.offset)
                picked = are_members(wanted.value, request) & are_members(wanted.value, request >> np.uint64(32))
                picked = np.flatnonzero(picked)
                sizes = (found.last - found.first + 1)[picked]
                block = np.repeat(picked, sizes)
                at = found.first[block] + np.arange(len(block)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                gram, whole = found.gram[block], slice_hashes(found.prefix, at, at + length)
                columns = [by_string.value.of(gram, whole), _signed(gram), whole.view(np.int64)]
                columns += [own[block], at - found.offset[block]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["range", "gram", "whole", "key", "first"]
                )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, equal, _ in _neighbours(batches):
            yield from rows.select(["key", "first"]).filter(pa.array(equal)).combine_chunks().to_batches()

    matched = _ordered(texts.mapInArrow(strings, "range long, gram long, whole long, key long, first long"), ranges)
    matched = matched.mapInArrow(match, "key long, first long").withColumn("last", F.col("first"))
    return (
        compared.where("repeated")
        .select("key", "first", "last")
        .unionByName(matched)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("starts"))
    )


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH
) -> DataFrame:
    """Every text without the bytes of strings of ``length`` bytes that also start elsewhere.

    Returns one row per input row: the id column, ``n_bytes``, ``spans``
    (removed runs, end exclusive, in byte offsets) and ``kept`` (the other
    bytes). All occurrences of a repeated string go, overlapping ones in one
    text included; strings never reach over the end of a text. Null texts
    count as empty, shorter texts and the empty table stay as they are, and
    copies of a text of ``length`` bytes or more are removed whole. Other
    columns are not read.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    starts = written(spark, repeated_spans(docs, "text", length), "repeated-strings")
    affected = spark.sparkContext.broadcast(membership_bits(starts, "key", TEXT_BITS))

    def pick(member: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = are_members(affected.value, batch.column(2).to_numpy().view(np.uint64))
                yield batch.filter(pa.array(found == member))

        return docs.withColumn("key", F.xxhash64("text")).mapInArrow(run, f"id {kind}, text string, key long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in buffers(batch.column(1)):
                spans, kept = [], []
                for i, text in enumerate(texts):
                    runs: list[dict[str, int]] = []
                    found = batch.column(2)[row + i].values
                    if found is not None:
                        for first, last in zip(found.field(0).to_pylist(), found.field(1).to_pylist()):
                            if runs and first <= runs[-1]["end"]:
                                runs[-1]["end"] = max(runs[-1]["end"], last + length)
                            else:
                                runs.append({"start": first, "end": last + length})
                    edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(text)]
                    spans.append(runs)
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(texts)),
                        pa.array([len(t) for t in texts], pa.int64()),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.array(kept, pa.binary()),
                    ],
                    names=["id", "n_bytes", "spans", "kept"],
                )

    schema = f"id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    # Only texts that may have repeats are shuffled to meet their spans.
    untouched = pick(False).select(
        "id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
        F.col("text").cast("binary").alias("kept"),
    )
    touched = pick(True).join(starts, "key", "left").select("id", "text", "starts").mapInArrow(cut, schema)
    return untouched.unionByName(touched).withColumnRenamed("id", id_column)


def _removed(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated byte strings of every document: how much goes, and a digest of what stays."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        _removed(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
