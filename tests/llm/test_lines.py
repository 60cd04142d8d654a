"""Checks line operators against direct Python on texts made up for the tests."""

import random
import re
from collections import Counter

from lakecurate.llm import lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside.update(range(i, i + 8))
    full = [x for x in text.split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(full) - len(set(full)), len(inside), failed


def test_figures_equal_direct_count(spark):
    rng = random.Random(2)
    some = lambda n, k=5: " ".join(rng.choice("ab#é🙂"[:k]) + str(rng.randint(0, 9)) for _ in range(n))
    part = some(30)
    texts = [None, "", " \t", "a", "one\n\none\none ", some(7), some(8), "a " * 8, "a " * 9, "x\x0by\x0cz\r\n w", "u\xa0v\x1cw"]
    texts += [f"{some(40)} {part} {some(rng.randint(0, 60))}\n{part}\n{some(9)} | $" for _ in range(20)]
    texts += [some(400, 2), some(20_000), "same line\n" * 3000]
    rows = [(i, t, f"host{i}", 1) for i, t in enumerate(texts)] + [(None, "b " * 30, None, 1)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    got = {r.doc_id: tuple(r.quality_)[:6] for r in lines.judge_quality(df).collect()}
    assert got == {i: figures(t) for i, t, *_ in rows}


def test_boilerplate_goes_and_depleted_pages_are_rejected(spark):
    text = lambda i: f"own words {i} " * 3 + " ".join(f"w{i}x{j}" for j in range(30))
    rows = [(i, f"  Share This page\n{text(i)}\n\nlast {i}", "a", 0) for i in range(40)]
    rows += [(100 + i, f"{text(i)}\nshare this page", None, 0) for i in range(30)]
    rows += [(200 + i, f"share this page\n{text(i)}", "small", 0) for i in range(5)]
    rows += [(300 + i, text(999), "copies", 0) for i in range(100)]
    rows += [(400, "share this page\n" + "share this page\n" * 30 + "w", "a", 0), (401, None, "a", 0), (401, None, "a", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lines_dropped int")
    out = {r.doc_id: r for r in lines.drop_boilerplate(df).collect()}
    assert lines.drop_boilerplate(df).columns == [*df.columns, "lines_dropped_"] and len(out) == len(rows) - 1
    assert out[3].text == f"{text(3)}\n\nlast 3" and out[3].lines_dropped_ == 1
    assert out[103].text == text(3) and out[400].text == "w"
    assert out[203].text == text(3) and out[300].text == text(999) and out[401].text is None
    kept = {r.doc_id: r.quality.kept for r in lines.judge_quality(df).collect()}
    assert kept[3] and kept[103] and kept[203] and kept[300] and not kept[400] and not kept[401]


def test_small_hosts_lose_their_boilerplate_too(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    menu = "home news contact " * 30
    rows = [(i, f"{menu}\n{text(i)}", "three pages") for i in range(3)]
    rows += [(10 + i, f"{menu}\n{text(i)}" if i < 4 else text(i), "fifty pages") for i in range(50)]
    rows += [(100 + i, f"{menu}\n{text(i)}", "two pages") for i in range(2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r.lines_dropped for r in lines.drop_boilerplate(df).collect()}
    assert {i for i, n in out.items() if n} == {0, 1, 2, 10, 11, 12, 13}
    # Distinct words only, so that no other rule rejects these pages.
    mostly = " ".join(f"menu{j}" for j in range(60))
    pages = spark.createDataFrame([(i, f"{mostly}\n{text(i)}", "a") for i in range(3)], "doc_id long, text string, source string")
    assert not any(r.quality.kept for r in lines.judge_quality(pages).collect())


def test_boilerplate_equals_direct_count(spark):
    rng = random.Random(4)
    pool = [f"Line {i} " for i in range(12)] + ["", " \t", "é 🙂"]
    rows = []
    for i in range(160):
        # Low lines are much more frequent than high ones; some texts are null, and some stand there twice.
        text = "\n".join(pool[min(int(rng.expovariate(0.35)), len(pool) - 1)].upper() if rng.random() < 0.3 else rng.choice(pool[6:]) + str(rng.randint(0, 99)) for _ in range(4))
        rows += [(i, rng.choice([None, text]) if i % 9 == 0 else text, rng.choice(["a", "b", None]), "k", "h", 1.5)] * (1 + (i % 20 == 0))
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    texts = {host: {t for _, t, h, *_ in rows if h == host and t is not None} for host in ("a", "b", None)}
    on = {host: Counter(k for t in own for k in {key(x) for x in t.split("\n")}) for host, own in texts.items()}
    drop = lambda line, host: key(line) and on[host][key(line)] >= max(3, 0.2 * len(texts[host]))
    want = []
    for i, text, host, *rest in rows:
        kept = None if text is None else [x for x in text.split("\n") if not drop(x, host)]
        want.append((i, None if kept is None else "\n".join(kept), host, *rest, 0 if kept is None else 4 - len(kept)))
    # Columns named like those used inside come through unchanged.
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, keys string, host string, cut double")
    got = lines.drop_boilerplate(df, ratio=0.2).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert 0 < sum(w[-1] for w in want) < 320
    judged = lines.judge_quality(df.withColumnRenamed("cut", "figures"))
    assert sorted(map(repr, map(tuple, judged.drop("quality").collect()))) == sorted(map(repr, rows))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert lines.drop_boilerplate(df).count() == 0 and lines.judge_quality(df).count() == 0
