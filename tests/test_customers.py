"""Customer-360 transforms on small hand-built documents."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.functions.columns import engagement_score
from lakecurate.plans.customers import (
    curate_customers,
    customer_360,
    engagement_rollup,
    flatten_transactions,
    high_value_shortlist,
)

RUN_TS = datetime(2024, 5, 1, 12, 0, tzinfo=timezone.utc)


def doc(cid, txns, region="EMEA"):
    return (cid, f"Name {cid}", region, "2023-01-05", ("a@b.example", "+99-1", ("City", "", "Land", "01234")),
            txns, (True, ["email"]))


def txn(tid, amount, status="completed", ts="2024-01-01T00:00:00Z"):
    return (tid, amount, "EUR", "books", ts, status)


def sess(sid, seconds, pages):
    return (sid, ("mobile", "ios", "4.2.1"), seconds, pages, "2024-01-02")


def small_shop(spark):
    """Five customers with transactions and five with sessions, made up for the test."""
    customers = spark.createDataFrame([
        doc("K1", [txn("A1", 30.25), txn("A2", 6100.0), txn("A3", 12.0, "pending")]),
        doc("K2", [txn("B1", 5000.0)]),
        doc("K3", []),
        doc("K4", [txn("D1", 74.9), txn("D2", 5001.5, "refunded")]),
        doc("K5", [txn("E1", 410.0)]),
    ], schemas.CUSTOMER_DOCUMENT)
    engagement = spark.createDataFrame([
        # 60 + 240 = 300 s over 2 sessions with (1 + 5) / 2 = 3 pages each.
        ("K1", [sess("p", 60, ["a"]), sess("q", 240, ["a", "b", "c", "d", "e"])], ("silver", 7, "2024-03-01")),
        # 180 s with 2 pages.
        ("K2", [sess("r", 180, ["a", "b"])], ("gold", 9, "2024-03-01")),
        # 30 + 30 + 60 = 120 s over 3 sessions with 1 page each.
        ("K4", [sess("s", 30, ["a"]), sess("t", 30, ["b"]), sess("u", 60, ["c"])], ("bronze", 1, "2024-03-01")),
        ("K5", [sess("v", 600, ["a", "b", "c", "d"])], ("gold", 3, "2024-03-01")),
        ("K9", [sess("w", 15, ["a"])], ("bronze", 2, "2024-03-01")),
    ], schemas.ENGAGEMENT_RECORD)
    return customers, engagement


def test_small_shop(spark):
    customers, engagement = small_shop(spark)
    flat, rollup = flatten_transactions(customers), engagement_rollup(engagement)
    # Seven transactions, and one row for the customer without any.
    assert flat.count() == 8 and rollup.count() == 5
    curated = curate_customers(flat, rollup, RUN_TS)
    scores = {r["customer_id"]: r["engagement_score"] for r in curated.collect()}
    # Minutes times one more than the pages per session: 5 * 4, 3 * 3, 2 * 2 and 10 * 5.
    assert scores == {"K1": 20.0, "K2": 9.0, "K3": None, "K4": 4.0, "K5": 50.0}
    high = {(r["customer_id"], r["txn_id"]) for r in curated.where("is_high_value").collect()}
    assert high == {("K1", "A2"), ("K4", "D2")}
    k3 = curated.where("customer_id = 'K3'").first()
    assert (k3["loyalty_tier"], k3["total_sessions"], k3["txn_amount"], k3["txn_status"]) == ("unrated", 0, 0.0, "unknown")


def test_empty_sessions_and_missing_pages(spark):
    engagement = spark.createDataFrame([
        ("A", [], ("gold", 1, None)),
        ("B", [sess("s1", 10, ["x", "y", "z"]), sess("s2", 5, None)], ("gold", 1, None)),
    ], schemas.ENGAGEMENT_RECORD)
    plain = {r["customer_id"]: r for r in engagement_rollup(engagement).collect()}
    assert plain["A"]["avg_pages_per_session"] is None and plain["A"]["total_sessions"] == 0
    assert plain["A"]["total_engagement_sec"] is None
    assert plain["B"]["avg_pages_per_session"] == 3.0
    old = {r["customer_id"]: r for r in engagement_rollup(engagement, missing_pages=-1).collect()}
    assert old["A"]["avg_pages_per_session"] == -1.0
    assert old["B"]["avg_pages_per_session"] == 1.0
    score = spark.range(1).select(engagement_score(F.lit(0), F.lit(-1.0)).alias("s")).first()["s"]
    assert score == 0.0


def test_dedup_keeps_latest_and_one_null_txn(spark):
    customers = spark.createDataFrame([
        doc("C1", [txn("T1", 10.0, ts="2024-01-01T00:00:00Z"), txn("T1", 20.0, ts="2024-02-01T00:00:00Z"),
                   txn(None, 1.0), txn(None, 2.0)]),
    ], schemas.CUSTOMER_DOCUMENT)
    engagement = spark.createDataFrame([
        ("C1", [sess("s", 60, ["a"])], ("gold", 10, None)),
        ("C1", [sess("s", 60, ["a"])], ("silver", 20, None)),
    ], schemas.ENGAGEMENT_RECORD)
    curated = curate_customers(flatten_transactions(customers), engagement_rollup(engagement), RUN_TS)
    rows = curated.collect()
    assert len(rows) == 2
    t1 = [r for r in rows if r["txn_id"] == "T1"][0]
    assert t1["txn_amount"] == 20.0 and t1["loyalty_points"] == 20


def test_high_value_threshold(spark):
    customers = spark.createDataFrame([doc("C1", [txn("A", 5000.0), txn("B", 5000.01), txn("C", None)])],
                                      schemas.CUSTOMER_DOCUMENT)
    engagement = spark.createDataFrame([], schemas.ENGAGEMENT_RECORD)
    curated = curate_customers(flatten_transactions(customers), engagement_rollup(engagement), RUN_TS)
    flags = {r["txn_id"]: r["is_high_value"] for r in curated.collect()}
    assert flags == {"A": False, "B": True, "C": False}


def test_customer_360_publishes_and_reruns(spark, scratch_dir):
    customers = spark.createDataFrame([
        doc("C1", [txn("T1", 1.0)], region=None),
        doc("C2", [txn("T2", 2.0)], region=""),
        doc("C3", [txn("T3", 3.0)], region="NA"),
    ], schemas.CUSTOMER_DOCUMENT)
    engagement = spark.createDataFrame([("C1", [sess("s", 60, ["a"])], ("gold", 1, None))], schemas.ENGAGEMENT_RECORD)
    run = customer_360(spark, customers, engagement, "c360_test.curated", f"{scratch_dir}/a", run_ts=RUN_TS)
    table = spark.table("c360_test.curated")
    assert table.columns[-1] == "region"
    regions = sorted((r["customer_id"], r["region"]) for r in table.collect())
    assert regions == [("C1", None), ("C2", None), ("C3", "NA")]
    staged = spark.read.parquet(f"{run.staging}/curated")
    stamps = {r[0] for r in staged.select("load_timestamp").union(table.select("load_timestamp")).collect()}
    assert len(stamps) == 1
    before = sorted(map(tuple, table.drop("load_timestamp").collect()), key=repr)
    customer_360(spark, customers, engagement, "c360_test.curated", f"{scratch_dir}/b")
    after = sorted(map(tuple, spark.table("c360_test.curated").drop("load_timestamp").collect()), key=repr)
    assert before == after
    assert run.counts["customer_records"] == 3


def test_customer_360_from_json_counts_malformed_lines(spark, scratch_dir):
    import json

    from lakecurate.plans.customers import read_customers_json, read_engagement_json

    # Made-up landed documents: one with every array empty, one cut off.
    cpath, epath = f"{scratch_dir}/customers.json", f"{scratch_dir}/engagement.json"
    with open(cpath, "w", encoding="utf-8") as f:
        f.write(json.dumps({"customer_id": "C1", "region": "NA", "transactions": [],
                            "preferences": {"newsletter": True, "channels": []}}) + "\n")
        f.write('{"customer_id": "C2", "transactions": [{"txn_id": "T1"\n')
        f.write(json.dumps({"customer_id": "C3", "name": "Zoë", "transactions": [{"txn_id": "T9", "amount": 7000.5}]})
                + "\n")
    with open(epath, "w", encoding="utf-8") as f:
        f.write(json.dumps({"customer_id": "C1", "sessions": [], "loyalty": {"tier": "gold", "points": 3}}) + "\n")
    customers = read_customers_json(spark, cpath)
    assert customers.schema["transactions"].dataType.elementType.names[0] == "txn_id"
    run = customer_360(spark, customers, read_engagement_json(spark, epath), "c360_json.curated",
                       f"{scratch_dir}/stage", run_ts=RUN_TS)
    assert run.counts["customer_records"] == 3 and run.counts["customer_records_malformed"] == 1
    rows = {r["customer_id"]: r for r in spark.table("c360_json.curated").collect()}
    assert set(rows) == {"C1", "C3"}
    assert rows["C3"]["name"] == "Zoë" and rows["C3"]["is_high_value"]
    assert rows["C1"]["loyalty_tier"] == "gold" and rows["C1"]["engagement_score"] is None


def test_customer_360_without_engagement_and_after_a_stop(spark, scratch_dir):
    customers, engagement = small_shop(spark)
    for i in range(2):
        run = customer_360(
            spark, customers, engagement.limit(0), table="stopped_run.curated", staging=f"{scratch_dir}/{i}",
            database_location=f"{scratch_dir}/db",
        )
        assert run.counts["customer_records"] == 5 and run.counts["engagement_records"] == 0
        assert spark.table("stopped_run.curated").count() == 8
        # What a stopped first publish leaves: files, but no table.
        spark.sql("DROP TABLE stopped_run.curated")
