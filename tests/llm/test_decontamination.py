"""Compares the benchmark search with a direct search on small texts made up for the tests."""

import re

from lakecurate.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def direct(docs, items):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    split = {}
    for item, text in items:
        w = WORD.findall(lower(text))
        n = min(10, len(w))
        split.setdefault(item, set()).update(tuple(w[i : i + n]) for i in range(len(w) - n + 1) if n)
    out = []
    for doc, text in docs:
        w, hit, found = WORD.findall(lower(text)), set(), set()
        for item, windows in split.items():
            for x in windows:
                for i in range(len(w) - len(x) + 1):
                    if tuple(w[i : i + len(x)]) == x:
                        hit.update(range(i, i + len(x)))
                        found.add(str(item))
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_equals_direct_search(spark):
    words = [f"w{i}" for i in range(60)]
    passage = " ".join(words[:25])
    items = [
        (1, passage),
        (2, "Short Item here"),
        (3, None),
        (4, "  "),
        (1, passage),
        (11, " ".join(words[5:16])),
        (5, "same " * 14),
        (6, "Über straße"),
    ]
    docs = [
        (1, "lead in " + passage.upper().replace(" ", ", ") + " tail"),
        (2, " ".join(words[3:12])),
        (3, " ".join(words[3:13])),
        (4, "a short-item, HERE and short item here"),
        (5, None),
        (6, ""),
        (7, "same " * 300),
        (8, "x " * 5000 + " ".join(words[10:22]) + " y" * 5000),
        (9, "über straße"),
        (9, "Über straße"),
        (None, " ".join(words[30:])),
    ]
    got = d.find_contamination(
        spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, row int"),
        spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, size int"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == direct(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in d.find_contamination(docs, items).collect()] == [(1, 2, 0, [])]
    assert d.find_contamination(docs.limit(0), items).count() == 0
