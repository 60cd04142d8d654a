"""Frequent itemsets and the most frequent item pairs.

``frequent_itemsets`` works by rising set size: a set can only be frequent if
all sets with one item less are. Baskets are stored once as bitmaps, one bit
per basket and frequent item, and a set is counted by intersecting the bitmaps
of its items. So the time grows with the baskets, however little they share.

``top_pairs`` finds the ``k`` pairs contained in the most transactions,
exactly, A-Priori style: a pair seen in ``c`` transactions only joins items
each seen in at least ``c`` transactions, so once a lower bound ``t`` on the
``k``-th largest pair count is known, only pairs of items with support
``>= t`` need counting. The bound comes from a probe over the most frequent
items, which takes in more of them until it has seen ``k`` pairs, so the long
tail of rare items never forms pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items times baskets of one block of bitmaps, and the most baskets in it.
BLOCK_CELLS, BLOCK_BASKETS = 1 << 24, 1 << 16


def _bitmaps(baskets: DataFrame, items: pa.Array) -> DataFrame:
    """Blocks of baskets (column ``items``) as bitmaps: one row of bits for each of ``items``."""
    size = min(BLOCK_BASKETS, max(64, BLOCK_CELLS // len(items) // 64 * 64))
    shipped = baskets.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        bits, used = np.zeros((len(known), size), dtype=bool), 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([np.packbits(bits[:, : -(-used // 64) * 64], axis=1).tobytes()], pa.binary())], names=["bits"])

        for batch in batches:
            lists, row = batch.column(0), 0
            while row < len(lists):
                part = lists.slice(row, size - used)
                item = pc.index_in(part.flatten(), value_set=known)
                basket = pc.list_parent_indices(part).to_numpy().astype(np.int64)
                frequent = item.is_valid().to_numpy(zero_copy_only=False)
                bits[item.drop_null().to_numpy(), used + basket[frequent]] = True
                row, used = row + len(part), used + len(part)
                if used == size:
                    yield packed()
                    bits[:], used = False, 0
        if used:
            yield packed()

    return baskets.select("items").mapInArrow(run, "bits binary")


def _candidates(sets: np.ndarray) -> np.ndarray:
    """Sets with one item more than ``sets`` (rows in rising order), all of whose subsets of that size are among them."""
    start = np.flatnonzero(np.append(True, (sets[1:, :-1] != sets[:-1, :-1]).any(axis=1)))
    size = np.diff(np.append(start, len(sets)))
    after = np.repeat(start + size, size) - np.arange(len(sets)) - 1
    first = np.repeat(np.arange(len(sets)), after)
    second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(after) - after, after)
    longer = np.column_stack([sets[first], sets[second, -1]])
    # Sums of random values tell sets apart; a chance match only leaves one more set to count.
    values = np.random.default_rng(1).integers(1 << 63, size=int(sets.max()) + 1, dtype=np.uint64)
    known = values[sets].sum(axis=1)
    for left_out in range(sets.shape[1] - 1):
        longer = longer[np.isin(values[longer].sum(axis=1) - values[longer[:, left_out]], known)]
    return longer


def _containing(bitmaps: DataFrame, items: int, sets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, baskets) of those ``sets`` that at least ``least`` baskets contain; ``bitmaps`` has ``items`` items."""
    shipped = bitmaps.sparkSession.sparkContext.broadcast(sets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = shipped.value
        total = np.zeros(len(sets), dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                bits = np.frombuffer(value.as_buffer(), dtype=np.uint8).reshape(items, -1).view(np.uint64)
                step = max(1, (1 << 17) // bits.shape[1])
                for i in range(0, len(sets), step):
                    common = bits[sets[i : i + step, 0]]
                    for item in sets[i : i + step, 1:].T:
                        common &= bits[item]
                    total[i : i + step] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["at", "n"])

    counts = bitmaps.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= least).toArrow().sort_by("at")
    return found["at"].to_numpy(), found["n"].to_numpy()


def frequent_itemsets(baskets: DataFrame, min_support: float, basket: str = "basket", item: str = "item") -> DataFrame:
    """Every item set contained in at least ``ceil(min_support * M)`` baskets.

    ``baskets`` holds (basket, item) rows; repeats of an item in a basket
    count once. Returns ``items`` (sorted ascending), ``size`` and ``baskets``.
    The sets of one size pass through the driver; their number depends on the
    support asked for, not on the number of baskets.
    """
    spark = baskets.sparkSession
    lists = baskets.groupBy(basket).agg(F.collect_set(item).alias("items")).checkpoint()
    least = max(1, math.ceil(min_support * lists.count()))
    support = lists.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    frequent = support.where(F.col("n") >= least).orderBy("item").toArrow()
    items, counts = frequent["item"].combine_chunks(), frequent["n"].to_numpy()
    schema = f"items array<{baskets.schema[item].dataType.simpleString()}>, size int, baskets bigint"
    found, sets = [], np.arange(len(items), dtype=np.int32).reshape(-1, 1)
    bitmaps = _bitmaps(lists, items).checkpoint() if len(items) > 1 else None
    while len(sets):
        ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * sets.shape[1])
        named = pa.ListArray.from_arrays(ends, items.take(pa.array(sets.ravel())))
        size = pa.array(np.full(len(sets), sets.shape[1], dtype=np.int32))
        found.append(pa.table([named, size, pa.array(counts)], names=["items", "size", "baskets"]))
        sets = _candidates(sets)
        if len(sets):
            at, counts = _containing(bitmaps, len(items), sets, least)
            sets = sets[at]
    return spark.createDataFrame(pa.concat_tables(found), schema) if found else spark.createDataFrame([], schema)


def _pair_counts(b: DataFrame, min_count: int) -> DataFrame:
    """Pairs (item_a < item_b) of baskets ``b`` seen in at least ``min_count`` baskets."""
    return (
        b.alias("x")
        .join(b.alias("y"), (F.col("x.b") == F.col("y.b")) & (F.col("x.i") < F.col("y.i")))
        .groupBy(F.col("x.i").alias("item_a"), F.col("y.i").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_count)
    )


def top_pairs(
    baskets: DataFrame, k: int, basket: str = "basket", item: str = "item", probe_items: int = 32
) -> DataFrame:
    """The ``k`` item pairs in the most baskets; ties by (item_a, item_b) ascending.

    Two steps, both exact. The probe counts pairs among only the
    ``probe_items`` most frequent items, then among four times as many, and so
    on until it finds ``k`` pairs; the ``k``-th largest count there, ``t``, is a
    lower bound on the ``k``-th largest count overall. A probe of all items is
    the result itself. The full pass then keeps items with support of at least
    ``t`` (both items of a pair are at least as frequent as the pair) and counts
    their pairs, keeping those seen ``t`` times or more: every pair of the true
    top ``k``, ties at the boundary included, is among them with its exact
    count. Returns
    ``item_a`` < ``item_b`` and ``baskets``.
    """
    b = baskets.select(F.col(basket).alias("b"), F.col(item).alias("i")).where(F.col("i").isNotNull()).distinct()
    b = b.checkpoint()
    support = b.groupBy("i").agg(F.count(F.lit(1)).alias("s")).checkpoint()
    items = support.count()
    probe = max(probe_items, math.ceil((1 + math.sqrt(1 + 8 * k)) / 2))
    while True:
        top_items = support.orderBy(F.col("s").desc(), F.col("i")).limit(probe).select("i")
        pairs = _pair_counts(b.join(top_items, "i", "left_semi"), 1)
        best = pairs.orderBy(F.col("baskets").desc(), "item_a", "item_b").limit(k)
        if probe >= items:
            return best
        kth = best.agg(F.min("baskets").alias("t"), F.count(F.lit(1)).alias("n")).first()
        if kth["n"] >= k:
            break
        probe *= 4
    t = int(kth["t"])
    frequent = support.where(F.col("s") >= t).select("i")
    pairs = _pair_counts(b.join(frequent, "i", "left_semi"), t)
    return pairs.orderBy(F.col("baskets").desc(), "item_a", "item_b").limit(k)
