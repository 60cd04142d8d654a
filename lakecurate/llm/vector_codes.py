"""Compresses vectors to one short code per part (product quantisation).

Vectors are cut into equal parts, and each part position has a codebook that
k-means rounds improve. Parts and entries hold whole numbers, so every distance
is exact. Fixed pivots save most of the work: the distance of each part to them
is stored once, and by the triangle inequality an entry is at least as far from
a part as their distances to any pivot differ. Entries are tried in the order of
that bound, until it exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.scan import written
from lakecurate.llm.vectors import matrix, whole_vectors

#: Pivots per part position.
PIVOTS = 4


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries far apart from each other, the first one included."""
    chosen = entries[:1]
    for _ in range(min(PIVOTS, len(entries)) - 1):
        nearest = ((entries[:, None] - chosen[None]) ** 2).sum(axis=2).min(axis=1)
        chosen = np.vstack([chosen, entries[nearest.argmax()]])
    return chosen


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of every point to every pivot."""
    return np.sqrt(np.stack([((points - p) ** 2).sum(axis=1) for p in pivots], axis=1))


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest entry, squared distance) for every point; ties go to the lower index."""
    apart = distances(entries, pivots)
    bounds = np.abs(to_pivots[:, :1] - apart[:, 0])
    for p in range(1, len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, p : p + 1] - apart[:, p]), out=bounds)
    # Less than any rounding error of the two roots, so that no entry is ruled out by one.
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-6, 0) ** 2
    order = np.argsort(bounds, axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    index = np.zeros(len(points), dtype=np.int64)
    open_ = np.arange(len(points))
    for turn in range(len(entries)):
        entry = order[open_, turn]
        possible = bounds[open_, entry] <= best[open_]
        open_, entry = open_[possible], entry[possible]  # later entries have bounds no lower
        if not len(open_):
            break
        exact = ((points[open_] - entries[entry]) ** 2).sum(axis=1)
        better = (exact < best[open_]) | ((exact == best[open_]) & (entry < index[open_]))
        best[open_[better]], index[open_[better]] = exact[better], entry[better]
    return index, best


def _assigned(batch: pa.RecordBatch, books: list[np.ndarray], pivots: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(part position, parts, index of the nearest entry, squared distance)."""
    x, stored = matrix(batch.column(0)), matrix(batch.column(1))
    width, per_part = x.shape[1] // len(books), stored.shape[1] // len(books)
    for p, (book, own) in enumerate(zip(books, pivots)):
        points = x[:, p * width : (p + 1) * width]
        yield p, points, *nearest(points, stored[:, p * per_part : (p + 1) * per_part], book, own)


def improved(vectors: DataFrame, books: list[np.ndarray], pivots: list[np.ndarray]) -> list[np.ndarray]:
    """One k-means round: every entry becomes the mean, rounded down, of the parts nearest to it."""
    width = books[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(books), len(books[0]), width + 1), dtype=np.int64)
        for batch in batches:
            for p, points, index, _ in _assigned(batch, books, pivots):
                np.add.at(total[p], index, np.column_stack([np.ones(len(points), dtype=np.int64), points]))
        part, entry = np.nonzero(total[:, :, 0])
        rows = [pa.array(part), pa.array(entry), pa.array(list(total[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(rows, names=["part", "entry", "sums"])

    partial = vectors.select("x", "to_pivots").mapInArrow(sums, "part long, entry long, sums array<long>")
    # One row per codebook entry reaches the driver.
    totals = partial.groupBy("part", "entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums"))
    out = [b.copy() for b in books]
    for part, entry, (count, *values) in totals.collect():
        out[part][entry] = [v // count for v in values]
    return out


def compress(
    df: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """A code for every vector: per part position, the index of the nearest codebook entry.

    Vectors count in whole multiples of 1/``scale``, rounded down. Codebooks start
    as the parts of the vectors with the smallest ids (nulls last). Returns the id
    column, ``code`` (two hex digits per part), ``error`` (squared distances summed
    over parts), ``label_error`` (errors summed over rows with the same label, nulls
    together) and ``codebooks_sha256``.

    Null, empty or non-finite vectors are dropped, and so are those of another
    length than most. Repeated rows get equal codes. A table with fewer rows than
    ``entries`` gives smaller codebooks, an empty one no rows. Vectors that can't be
    cut into ``parts`` equal parts raise a ValueError, as more than 256 entries do.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits per part, so 1 to 256 entries")
    spark = df.sparkSession
    vectors = whole_vectors(df, vector_column, scale, {"id": id_column, "label": label_column})
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).select("x").toPandas()["x"]
    kind = df.schema[id_column].dataType.simpleString()
    if not len(first):
        return vectors.selectExpr(f"id as `{id_column}`", "'' as code", "0L as error", "0L as label_error", "'' as codebooks_sha256")
    start = np.array(first.tolist(), dtype=np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} entries can't be cut into {parts} equal parts")
    books = np.split(start, parts, axis=1)
    pivots = [choose_pivots(b) for b in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.split(matrix(batch.column(2)), parts, axis=1)
            to_pivots = np.hstack([distances(x, p) for x, p in zip(points, pivots)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(to_pivots), pa.list_(pa.float64()))], names=["id", "label", "x", "to_pivots"])

    label = df.schema[label_column].dataType.simpleString()
    measured = vectors.select("id", "label", "x").mapInArrow(measure, f"id {kind}, label {label}, x array<long>, to_pivots array<double>")
    measured = written(spark, measured, "pivot-distances")
    for _ in range(rounds):
        books = improved(measured, books, pivots)
    digest = hashlib.sha256(",".join(str(v) for b in books for e in b for v in e).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_assigned(batch, books, pivots))
            code = np.stack([index for _, _, index, _ in found], axis=1).astype(np.uint8)
            error = sum(e for *_, e in found)
            values = [batch.column(2), batch.column(3), pa.array([c.tobytes().hex() for c in code], pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(values, names=["id", "label", "code", "error"])

    coded = measured.select("x", "to_pivots", "id", "label").mapInArrow(encode, f"id {kind}, label {label}, code string, error long")
    coded = written(spark, coded, "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return joined.select(F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of eight parts for all embeddings."""
    return compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
