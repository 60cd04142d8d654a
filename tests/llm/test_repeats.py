"""Compares repeat removal with a direct search on small texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from lakecurate.llm import repeats
from lakecurate.llm.repeats import remove_repeats


def direct(docs, length):
    texts = [(t or "").encode() for _, t in docs]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, _), t in zip(docs, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = [i for i, g in enumerate(gone) if g and not (i and gone[i - 1])]
        out.append((doc, len(t), len(spans), bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def corpus(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    shared = [text(n) for n in (199, 200, 201, 260, 700)]
    docs = [text(rng.randint(0, 900)) for _ in range(40)]
    for _ in range(60):
        parts = [text(rng.randint(0, 150))]
        for s in rng.choices(shared, k=2):
            a = rng.randint(0, max(0, len(s) - 150))
            parts += [s[a : a + rng.randint(150, 700)], text(rng.randint(0, 90))]
        docs.append("".join(parts))
    docs += [docs[-1], docs[-1], docs[-2], "a" * 1000, "ab" * 300, "a" * 200, "", None, text(30_000)]
    return list(enumerate(docs)) + [(None, text(300))]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_direct_search(spark, seed):
    docs = corpus(seed)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string").repartition(5)
    got = [(r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(df).collect()]
    assert sorted(got, key=repr) == direct(docs, 200)


def test_splitters_on_both_sides_of_the_sign_bit(spark, monkeypatch):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcde ", k=n))
    # An anchor is the least of many hashes, so only periodic text has large ones.
    shared = [(a + b) * 100 for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst" if a <= b]
    docs = list(enumerate(text(150) + s + text(150) for s in shared * 2))
    blocks = repeats.Blocks([t.encode() for _, t in docs], 200)
    wholes = {}
    for gram, whole in zip(blocks.gram.tolist(), blocks.whole.tolist()):
        wholes.setdefault(gram, []).append(whole >> 63)
    # Two blocks share such a gram and part of their bytes, and fall on either side of a splitter on it.
    torn = sorted(gram for gram, sides in wholes.items() if sorted(sides) == [0, 1])
    assert torn[0] < 1 << 63 < torn[-1]
    splitters = np.array([torn[0], torn[-1]], dtype=np.uint64)
    monkeypatch.setattr(repeats.Ranges, "__init__", lambda self, sampled, n: setattr(self, "splitters", splitters))
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted([(r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in got], key=repr) == direct(docs, 200)


def test_passage_in_most_texts(spark):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = text(900)
    docs = [text(120) + passage + text(120) for _ in range(150)]
    docs += [text(50) + passage[200:450] + text(50), passage[100:310], passage[:199], text(400)]
    docs = list(enumerate(docs))
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert sorted([(r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in got], key=repr) == direct(docs, 200)
    # Two copies of each block of the passage are compared, the others are known to be repeated.
    blocks = repeats.Blocks([t.encode() for _, t in docs], 200)
    left = Counter(blocks.whole[~repeats._known(blocks.whole)].tolist())
    assert set(left) == set(blocks.whole.tolist()) and max(left.values()) == 2


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
