"""Operators checked against brute-force versions on small invented input."""

import itertools
import random

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakecurate.operators.asof import latest_earlier_match
from lakecurate.operators.graph import connected_components
from lakecurate.operators.itemsets import _bitmaps, frequent_itemsets, top_pairs
from lakecurate.operators.relational import top_k_per_group


def test_top_k_per_group_matches_plain_window(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), f"k{i:03d}", rnd.randint(0, 20)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = top_k_per_group(df, ["g"], 5, order, salt=F.col("k"), buckets=16)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 5")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_latest_earlier_match(spark):
    probes = spark.createDataFrame(
        [("c", "p", 10, "r1"), ("c", "p", 5, "r2"), ("c", "q", 10, "r3"), ("c", "p", 1, "r4")],
        "cust string, prod string, t int, id string")
    refs = spark.createDataFrame(
        [("c", "p", 3, "i1"), ("c", "p", 10, "i2"), ("c", "p", 10, "i3"), ("c", "p", 11, "i4"), ("c", "p", None, "i0")],
        "cust string, prod string, t int, inv string")
    got = {r["id"]: r["match_inv"] for r in latest_earlier_match(
        probes, refs, ["cust", "prod"], "t", "inv", ["inv"]).collect()}
    assert got == {"r1": "i3", "r2": "i1", "r3": None, "r4": None}


def test_latest_earlier_match_across_months(spark):
    probes = spark.createDataFrame(
        [("c", "2024-03-05", "r1"), ("c", "2024-01-02", "r2"), ("c", "2024-06-01", "r3"), ("d", "2024-03-01", "r4"), ("c", None, "r5")],
        "cust string, t string, id string").withColumn("t", F.to_timestamp("t"))
    refs = spark.createDataFrame(
        [("c", "2024-01-03", "i1"), ("c", "2024-01-20", "i2"), ("c", "2024-03-06", "i3"), ("c", "2024-03-31", "i4"), ("d", "2024-04-01", "i5")],
        "cust string, t string, inv string").withColumn("t", F.to_timestamp("t"))
    for period in (None, "month", "day"):
        got = latest_earlier_match(probes, refs, ["cust"], "t", "inv", ["inv"], period=period)
        assert {r["id"]: r["match_inv"] for r in got.collect()} == {
            "r1": "i2", "r2": None, "r3": "i4", "r4": None, "r5": None}


def test_connected_components_brute_force(spark):
    rnd = random.Random(11)
    entities = [f"e{i:02d}" for i in range(40)]
    edges = [(rnd.choice(entities), f"k{rnd.randint(0, 25)}") for _ in range(45)]
    got = {r["entity"]: (r["component"], r["size"]) for r in connected_components(
        spark.createDataFrame(edges, "entity string, key string"),
        entities=spark.createDataFrame([(e,) for e in entities], "entity string")).collect()}
    parent = {e: e for e in entities}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for e, k in edges:
        by_key.setdefault(k, []).append(e)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for e in entities:
        groups.setdefault(find(e), []).append(e)
    want = {e: (min(g), len(g)) for g in groups.values() for e in g}
    assert got == want


def _baskets(seed=5, n=120):
    rnd = random.Random(seed)
    items = [f"p{i}" for i in range(12)]
    rows = []
    for b in range(n):
        k = rnd.randint(1, 6)
        chosen = rnd.sample(items[:6], min(k, 3)) + rnd.sample(items, k)
        rows += [(f"b{b}", i) for i in chosen]
    return rows


def test_frequent_itemsets_brute_force(spark):
    rows = _baskets()
    got = {tuple(r["items"]): r["baskets"] for r in frequent_itemsets(
        spark.createDataFrame(rows, "basket string, item string"), 0.1).collect()}
    txns = {}
    for b, i in rows:
        txns.setdefault(b, set()).add(i)
    need = -(-len(txns) * 10 // 100)
    items = sorted({i for _, i in rows})
    want = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            n = sum(1 for t in txns.values() if set(combo) <= t)
            if n >= need:
                want[combo] = n
                found = True
        if not found:
            break
    assert got == want


def test_unlike_baskets_are_counted_in_blocks(spark):
    """Baskets made up so that hardly any two are alike still take few rows, and every pair is counted."""
    drawn = F.expr("transform(sequence(1, 12), i -> xxhash64(id, i) & 31)")
    baskets = spark.range(0, 5000, 1, 2).select(F.col("id").alias("basket"), F.explode(drawn).alias("item")).distinct().checkpoint()
    got = {tuple(r["items"]): r["baskets"] for r in frequent_itemsets(baskets, 0.08).collect() if r["size"] == 2}
    pairs = baskets.alias("a").join(baskets.alias("b"), F.expr("a.basket = b.basket and a.item < b.item")).groupBy("a.item", "b.item")
    assert got == {(a, b): n for a, b, n in pairs.count().where("count >= 400").collect()} and len(got) > 100
    lists = baskets.groupBy("basket").agg(F.collect_list("item").alias("items"))
    assert _bitmaps(lists.coalesce(2), pa.array(range(32), pa.int64())).count() <= 2
    assert frequent_itemsets(baskets.where("false"), 0.08).collect() == []


def test_top_pairs_brute_force(spark):
    rows = _baskets(seed=9, n=200)
    got = [tuple(r) for r in top_pairs(spark.createDataFrame(rows, "basket string, item string"), 10).collect()]
    txns = {}
    for b, i in rows:
        txns.setdefault(b, set()).add(i)
    counts = {}
    for t in txns.values():
        for a, b in itertools.combinations(sorted(t), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    want = sorted(((a, b, n) for (a, b), n in counts.items()), key=lambda x: (-x[2], x[0], x[1]))[:10]
    assert got == want


def test_top_pairs_of_rare_items(spark):
    """The most frequent items are always bought alone, so the first probe finds no pair."""
    rows = [(f"alone{n}", f"top{n % 8}") for n in range(160)]
    rows += [(f"{pair}-{n}", f"{side}{pair}") for pair in range(6) for n in range(pair + 1) for side in "ab"]
    df = spark.createDataFrame(rows, "basket string, item string")
    for probe in (2, 64):
        got = [tuple(r) for r in top_pairs(df, 3, probe_items=probe).collect()]
        assert got == [("a5", "b5", 6), ("a4", "b4", 5), ("a3", "b3", 4)]
    assert top_pairs(df, 50, probe_items=2).count() == 6
    assert top_pairs(df.limit(0), 3).count() == 0


def test_named_relational_helpers(spark):
    from lakecurate.operators.relational import filter_serving, group_sum_rounded, row_audit

    df = spark.createDataFrame([("a", 1.005, True, None), ("a", 2.0, False, 30.0), ("b", 0.1, False, None)],
                               "k string, v double, f boolean, s double")
    sums = {r["k"]: r["t"] for r in group_sum_rounded(df, ["k"], "v", "t").collect()}
    assert sums == {"a": 3.01, "b": 0.1}
    assert {(r["stage"], r["rows"]) for r in row_audit({"all": df, "a": df.where("k = 'a'")}).collect()} == {
        ("all", 3), ("a", 2)}
    assert filter_serving(df, "f", "s", 20.0).count() == 2


def test_connected_components_long_chain(spark):
    # A chain e0 - e1 - ... - e63, each pair sharing one key.
    edges = [(f"e{i:02d}", f"k{i}") for i in range(63)] + [(f"e{i + 1:02d}", f"k{i}") for i in range(63)]
    out = connected_components(spark.createDataFrame(edges, "entity string, key string")).collect()
    assert {(r["component"], r["size"]) for r in out} == {("e00", 64)}
