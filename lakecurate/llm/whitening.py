"""Whitens embeddings along the principal components of their covariance.

Spark sums up the covariance of the distinct vectors. Its components come from
spectral divide and conquer: the polar factor of the covariance minus a shift
is the sign of each component's eigenvalue, so it splits the space in two, and
either half is split again until single components are left. The polar factor
is found by the QR-based dynamically weighted Halley iteration (QDWH).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.scan import written
from lakecurate.llm.vectors import matrix, whole_vectors

_EPS = float(np.finfo(np.float64).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based Halley steps with dynamic weights."""
    x = a / np.linalg.norm(a)
    low, size = _EPS, len(a)  # a bound below the singular values; smaller ones have no sure sign anyway
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        first = np.sqrt(1 + d)
        wa = first + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * first))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))
        before, x = x, wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
        if low > 1 - 1e-12 and np.linalg.norm(x - before) < 1e-13 * size:
            break
    return x


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    values, vectors = _split(a, np.linalg.norm(a))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _halves(rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthogonal bases of the spaces in which ``rest`` is positive and negative."""
    size = len(rest)
    projector = (polar_factor(rest) + np.eye(size)) / 2
    above = min(size - 1, max(1, round(np.trace(projector))))
    # The range of the projector, from its longest columns, projected once more against rounding errors.
    basis, _ = np.linalg.qr(projector[:, np.argsort(-np.diag(projector), kind="stable")])
    basis, _ = np.linalg.qr(projector @ basis[:, :above], mode="complete")
    return basis[:, :above], basis[:, above:]


def _split(a: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    size = len(a)
    rest = a - np.trace(a) / size * np.eye(size)  # some eigenvalue lies on either side of the mean
    spread = np.linalg.norm(rest) / size
    if size == 1 or spread * size <= 4 * _EPS * norm:
        return np.diag(a).copy(), np.eye(size)
    best, parts = np.inf, ()
    # An eigenvalue at the shift itself has no sure sign; then a shift beside it splits better.
    for aside in (0, 0.3, -0.3, 0.7, -0.7):
        found = _halves(rest - aside * spread * np.eye(size))
        coupling = np.linalg.norm(found[0].T @ a @ found[1])
        if coupling < best:
            best, parts = coupling, found
        if best <= 4 * size * _EPS * norm:
            break
    halves = []
    for part in parts:
        inner = part.T @ a @ part
        values, vectors = _split((inner + inner.T) / 2, norm)
        halves.append((values, part @ vectors))
    return np.concatenate([h[0] for h in halves]), np.hstack([h[1] for h in halves])


def _summed(vectors: DataFrame, width: int, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``terms``, which turns a block of them into a matrix of ``width`` columns."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(matrix(batch.column(0))) for batch in batches)
        if not np.isscalar(total):
            rows = [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(rows, names=["i", "row"])

    sums = [F.sum(F.col("row")[j]).alias(str(j)) for j in range(width)]
    # The driver gets one matrix, whose size depends on the length of a vector alone.
    rows = vectors.select("x").mapInArrow(partial, "i int, row array<double>").groupBy("i").agg(*sums).toPandas()
    return rows.sort_values("i").drop(columns="i").to_numpy()


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors with the column sums ``sums``."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n


def fit(vectors: DataFrame, keep: int) -> Whitening:
    """Learns up to ``keep`` components from column ``x``, each distinct vector counting once.

    Components whose variance is within rounding errors are left out.
    """
    distinct = written(vectors.sparkSession, vectors.select("x").distinct(), "distinct-vectors")
    width = len((distinct.first() or [[]])[0])
    found = distinct.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[j]) for j in range(width)]).first()
    n, sums = found[0], np.array(found[1:], dtype=np.int64)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    centred = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0).centred

    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        return c.T @ c

    covariance = _summed(distinct, width, products) / n
    values, directions = components(covariance)
    kept = (values > width * _EPS * values[0])[:keep].sum()
    projection = directions[:, :kept] / np.sqrt(values[:kept])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ projection
        return w.T @ w

    error = np.abs(_summed(distinct, kept, whitened_products) / n - np.eye(kept)).max() if kept else 0.0
    return Whitening(n, sums, projection, values[:kept] / np.trace(covariance), float(error))


def whiten(df: DataFrame, keep: int = 16, scale: int = 64, shift: int = 1_000_000, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Coordinates of every vector along up to ``keep`` components, each of unit variance.

    Entries are rounded down to multiples of 1/``scale`` and shifted, which makes
    their sums exact. Returns for each row and component the id column,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (sum of squares of n times the distance from the mean; null
    beyond 64 bits), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the covariance of the result is from the identity).

    Null, empty or non-finite vectors are dropped, and so are those of another
    length than most; repeated rows each get their own. If all vectors are
    equal, or the table is empty, there is no component and no row.
    """
    vectors = whole_vectors(df, vector_column, scale, {"id": id_column})
    vectors = vectors.withColumn("x", F.transform("x", lambda e: e + shift))
    learned = fit(vectors, keep)
    count = len(learned.explained)
    kind = df.schema[id_column].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if count else []:
            x = matrix(batch.column(1))
            apart = learned.n * x - learned.sums
            if np.abs(apart).max(initial=0) < 2**31 / np.sqrt(apart.shape[1]):
                deviation = (apart * apart).sum(axis=1).tolist()
            else:
                deviation = [d if d < 2**63 else None for d in (apart.astype(object) ** 2).sum(axis=1)]
            row = np.repeat(np.arange(len(x)), count)
            values = [
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), learned.n)),
                pa.array(deviation, pa.int64()).take(pa.array(row)),
                pa.array((learned.centred(x) @ learned.projection).ravel()),
                pa.array(np.tile(learned.explained, len(x))),
                pa.array(np.full(len(row), learned.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(values, names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.select("id", "x").mapInArrow(apply, schema)


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
