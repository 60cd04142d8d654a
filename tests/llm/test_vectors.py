"""Whitening and vector codes against plain numpy on small vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from lakecurate.llm import vector_codes, whitening

ODD = [None, [], [1.0], [0.5, None] * 4, [float("nan")] * 8, [float("inf")] + [0.0] * 7]


def table(spark, count, seed=5):
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(count, 8)) * [4, 3, 2.5, 2, 1.5, 1, 0.7, 0.5]).round(3).tolist()
    vectors += vectors[:1] * 40 + ODD
    # The extra column and the id column have names that are used inside.
    rows = [(i, v, None if i % 5 == 0 else i % 3, 1) for i, v in enumerate(vectors)]
    schema = "x long, embedding array<double>, label int, component int"
    return spark.createDataFrame(rows, schema).repartition(4), [r for r in rows if r[1] and len(r[1]) == 8 and all(e is not None and math.isfinite(e) for e in r[1])]


def test_whitening_matches_an_eigendecomposition(spark):
    df, sound = table(spark, 120)
    got = whitening.whiten(df, keep=5, id_column="x").toPandas()
    x = np.floor(64 * np.array([r[1] for r in sound])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == 5 * len(sound) and set(got["n"]) == {n}
    wide = got.pivot(index="x", columns="component", values="whitened").loc[[r[0] for r in sound]].to_numpy()
    signs = np.sign((wide * want[:, :5]).sum(axis=0))
    assert np.allclose(wide * signs, want[:, :5], atol=1e-9)
    assert np.allclose(got.groupby("component")["explained"].first(), values[:5] / values.sum())
    deviation = {r[0]: int(d) for r, d in zip(sound, ((n * x - sums) ** 2).sum(axis=1))}
    assert dict(zip(got["x"], got["deviation"])) == deviation
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9


def test_equal_and_absent_vectors_have_no_components(spark):
    assert whitening.whiten(table(spark, 0)[0].where("embedding is null"), id_column="x").count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<float>")
    assert whitening.whiten(same).count() == 0


@pytest.mark.parametrize("values", [[3, 2, 1], [2, 2, 2], [5, 5, 1, 0, 0], [1 + 1e-9, 1, 1 - 1e-9, 0.5], [4, 3, 3, 3, 3, 2]])
def test_components_of_close_and_equal_eigenvalues(values):
    rng = np.random.default_rng(8)
    q, _ = np.linalg.qr(rng.normal(size=(len(values),) * 2))
    a = q @ np.diag(np.array(values, dtype=float)) @ q.T
    found, vectors = whitening.components((a + a.T) / 2)
    assert np.allclose(found, values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13)


def plain_codes(rows, parts, entries, rounds):
    """The same k-means with every distance computed."""
    x = np.floor(4096 * np.array([r[1] for r in rows])).astype(np.int64)
    cut = np.split(x, parts, axis=1)
    books = [c[:entries].copy() for c in cut]

    def assign():
        squares = [((c[:, None] - b[None]) ** 2).sum(axis=2) for c, b in zip(cut, books)]
        return [s.argmin(axis=1) for s in squares], sum(s.min(axis=1) for s in squares)

    for _ in range(rounds):
        for c, b, index in zip(cut, books, assign()[0]):
            for e in set(index.tolist()):
                b[e] = c[index == e].sum(axis=0) // (index == e).sum()
    index, error = assign()
    codes = ["".join(f"{i:02x}" for i in row) for row in zip(*index)]
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    labels = {}
    for r, e in zip(rows, error.tolist()):
        labels[r[2]] = labels.get(r[2], 0) + e
    return sorted((r[0], c, e, labels[r[2]], digest) for r, c, e in zip(rows, codes, error.tolist()))


@pytest.mark.parametrize("count, parts, entries", [(300, 4, 16), (90, 8, 7), (1, 2, 16)])
def test_codes_match_exhaustive_search(spark, count, parts, entries):
    df, sound = table(spark, count)
    got = vector_codes.compress(df, parts=parts, entries=entries, id_column="x").collect()
    assert sorted(map(tuple, got)) == plain_codes(sound, parts, entries, 6)


def test_codes_of_odd_tables(spark):
    assert vector_codes.compress(table(spark, 0)[0].where("embedding is null"), id_column="x").collect() == []
    with pytest.raises(ValueError):
        vector_codes.compress(table(spark, 9)[0], parts=3, id_column="x")
