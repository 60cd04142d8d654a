"""Compares SimHash groups with all-pairs comparison on small texts made up for the tests."""

import random

import numpy as np
import xxhash

from lakecurate.llm import simhash


def direct_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32})
    words = [w for w in words.split(" ") if w]
    n = min(3, len(words))
    h = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_every_close_pair_meets_at_an_anchor():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    flips = [sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for n in rng.integers(0, 3, 300)]
    others = prints ^ np.array(flips, dtype=np.uint64)
    rows, sought = simhash.anchors(prints, 2)
    reach = set(zip(rows.tolist(), sought.tolist()))
    assert len(reach) == len(rows)
    assert all((i, a) in reach for i, a in zip(*(x.tolist() for x in simhash.anchors(others))))


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.choice(["alpha", "beta", "GAMMA", "delta", "éa", "x\ty"]) + str(rng.randint(0, 40)) for _ in range(900)]
    docs = [(1, None), (2, ""), (3, " \n"), (None, "one"), (5, "One"), (6, "one two three"), (7, "a" * 9000)]
    for i in range(120):
        words = list(base)
        for _ in range(rng.randint(0, 14)):
            words[rng.randrange(900)] = f"new{rng.random()}"
        docs.append((10 + i, " ".join(words)))
    docs += [docs[-1], (500, docs[-2][1])]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, print int")
    got = [(r.doc_id, r.print % 2**64, r.component_id) for r in simhash.near_duplicates(df).collect()]

    prints = [direct_print(t) for _, t in docs]
    group = list(range(len(docs)))
    for _ in docs:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    least = lambda g: min((d for (d, _), x in zip(docs, group) if x == g and d is not None), default=None)
    want = [(d, p, least(g)) for (d, _), p, g in zip(docs, prints, group)]
    assert 5 < len(set(group)) < len(docs)
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
