"""Product recommendations on purchases made up for the test, and on the retail lines."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from lakecurate.plans.recommendations import product_recommendations, purchases, run_product_recommendations
from lakecurate.plans.retail import run_clean_retail

LINE = "invoice_id string, customer_id string, product_id string, quantity int"


def test_two_tastes(spark):
    """Customers buy from one of two shelves of 20 products; each should be offered the rest of theirs."""
    rng = random.Random(3)
    lines, own = [], defaultdict(set)
    for c in range(60):
        for p in rng.sample(range(20), 12):
            lines.append((f"{c}-{p}", f"c{c}", f"{'ab'[c % 2]}{p}", 1))
            own[f"c{c}"].add(lines[-1][2])
    lines += [("1", "all", f"{s}{p}", 2) for s in "ab" for p in range(20)]
    lines += [("C2", "returns", "a1", -1), ("3", "UNKNOWN", "a1", 5), ("4", "c0", None, 1)]
    out = product_recommendations(spark.createDataFrame(lines, LINE), 5).collect()
    got = defaultdict(list)
    for r in sorted(out, key=lambda r: r["rank"]):
        got[r.customer_id].append(r.product_id)
    assert set(got) == {*own, "returns"}  # "all" has nothing left to buy
    assert all(len(p) == len(set(p)) == 5 for p in got.values())
    assert not any(own[c] & set(p) for c, p in got.items())
    fitting = sum(p[0] == "ab"[int(c[1:]) % 2] for c, ps in got.items() if c != "returns" for p in ps)
    assert fitting >= 0.95 * 5 * 60


def test_no_purchases(spark):
    lines = spark.createDataFrame([("C1", "x", "a", -1)], LINE)
    assert product_recommendations(lines).collect() == []


def test_retail_lines(spark, sf0001):
    out = run_product_recommendations(spark, sf0001).checkpoint()
    clean = run_clean_retail(spark, sf0001)
    assert out.join(purchases(clean), ["customer_id", "product_id"]).count() == 0
    known = clean.where("customer_id != 'UNKNOWN'").select("customer_id").distinct().count()
    per_customer = out.groupBy("customer_id").agg(F.count("rank").alias("n"), F.max("rank").alias("last"))
    assert per_customer.where("n = 10 and last = 10").count() == known
