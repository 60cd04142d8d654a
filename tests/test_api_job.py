"""From page addresses to the published table, over pages that the test writes."""

import json

import pytest
from pyspark.sql import functions as F
from lakecurate.plans.api_job import FetchFailed, fetch_customer_360, main
from lakecurate.sinks.files import csv_export
from lakecurate.sources.files import csv_scan


def pages(folder):
    """Made-up customer pages: a list over several lines, a single document, and a cut-off body."""
    customer = lambda i, amount: {
        "customer_id": f"C{i}", "name": "Ünal", "region": "EMEA" if i % 2 else None,
        "transactions": [{"txn_id": f"T{i}", "amount": amount, "timestamp": "2024-05-01T10:00:00Z"}]}
    bodies = [json.dumps([customer(1, 6000.0), customer(2, 5.0)], indent=2), json.dumps(customer(3, 1.0)), '[{"customer_id": "C4"']
    for i, body in enumerate(bodies):
        with open(f"{folder}/{i}.json", "w", encoding="utf-8") as f:
            f.write(body)
    return [f"file://{folder}/{i}.json" for i in range(len(bodies))]


def engagement_file(folder):
    record = {"customer_id": "C1", "sessions": [{"session_id": "S1", "duration_sec": 120, "pages_viewed": ["/a"]}],
              "loyalty": {"tier": "gold", "points": 7}}
    with open(f"{folder}/engagement.json", "w") as f:
        f.write(json.dumps(record) + "\n")
    return f"{folder}/engagement.json"


def test_command_line_publishes_fetched_pages(spark, scratch_dir):
    urls = pages(scratch_dir)
    with open(f"{scratch_dir}/addresses.txt", "w") as f:
        f.write("\n".join([*urls, urls[0], ""]))
    run = main(["--addresses", f"{scratch_dir}/addresses.txt", "--engagement", engagement_file(scratch_dir),
                "--staging", f"{scratch_dir}/staging", "--database", "fetched_test", "--table", "people"], spark)
    got = spark.table("fetched_test.people").select("customer_id", "txn_id", "is_high_value", "loyalty_tier", "region")
    assert sorted(map(tuple, got.collect())) == [
        ("C1", "T1", True, "gold", "EMEA"), ("C2", "T2", False, "unrated", None), ("C3", "T3", False, "unrated", "EMEA")]
    assert run.counts["quarantined_pages"] == 1
    landed = {r["url"]: r["body"] for r in spark.read.parquet(f"{scratch_dir}/staging/landing").collect()}
    assert landed == {u: open(u.removeprefix("file://"), encoding="utf-8").read() for u in urls}


def test_missing_page_publishes_nothing(spark, scratch_dir):
    urls = spark.createDataFrame([(u,) for u in [*pages(scratch_dir), f"file://{scratch_dir}/none.json"]], "url string")
    engagement = spark.read.json(engagement_file(scratch_dir))
    with pytest.raises(FetchFailed, match="1 pages"):
        fetch_customer_360(spark, urls, engagement, "fetched_test.nothing", f"{scratch_dir}/staging")
    assert not spark.catalog.tableExists("fetched_test.nothing")


def test_empty_and_null_text_stay_apart_in_csv(spark, scratch_dir):
    rows = [(1, ""), (2, None), (3, 'a "b",\nc ')]
    csv_export(spark.createDataFrame(rows, "i int, t string"), f"{scratch_dir}/out")
    back = csv_scan(spark, f"{scratch_dir}/out", "i int, t string")
    assert sorted(map(tuple, back.select("i", F.col("t")).collect())) == rows
