"""Refreshing the published customer-360 table after updates arrive."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.plans.api import refresh_customer_360, upsert_profiles
from lakecurate.plans.customers import customer_360
from tests.test_customers import doc, sess, txn

T1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T2 = datetime(2024, 2, 1, tzinfo=timezone.utc)


def test_refresh_rewrites_only_updated_customers(spark, scratch_dir):
    customers = spark.createDataFrame([
        doc("C1", [txn("T1", 10.0)], region="EMEA"),
        doc("C2", [txn("T2", 20.0)], region="NA"),
        doc("C3", [txn("T3", 30.0)], region="EMEA"),
        doc("C4", [txn("T4", 40.0)], region="LATAM"),
    ], schemas.CUSTOMER_DOCUMENT)
    engagement = spark.createDataFrame([("C1", [sess("s", 120, ["a"])], ("gold", 5, None))], schemas.ENGAGEMENT_RECORD)
    table = "refresh_test.curated"
    customer_360(spark, customers, engagement, table, f"{scratch_dir}/first", run_ts=T1)
    update = spark.createDataFrame([doc("C1", [txn("T9", 9000.0)], region="APAC"),
                                    doc("C4", [txn("T4", 40.0)], region="APAC")], schemas.CUSTOMER_DOCUMENT)
    update = update.select(
        F.lit(datetime(2024, 1, 15)).cast("timestamp").alias("fetched_at"),
        F.lit(1).cast("bigint").alias("request_id"), F.lit(0).alias("doc_index"), "*")
    profiles = upsert_profiles(customers, update)
    refresh_customer_360(spark, table, profiles, engagement, f"{scratch_dir}/refresh", run_ts=T2)
    rows = {(r["customer_id"], r["txn_id"]): r for r in spark.table(table).collect()}
    assert set(rows) == {("C1", "T9"), ("C2", "T2"), ("C3", "T3"), ("C4", "T4")}
    assert rows[("C4", "T4")]["region"] == "APAC"
    assert spark.table(table).count() == 4
    assert rows[("C1", "T9")]["region"] == "APAC" and rows[("C1", "T9")]["is_high_value"]
    assert rows[("C1", "T9")]["load_timestamp"].replace(tzinfo=None) == datetime(2024, 2, 1)
    assert rows[("C3", "T3")]["load_timestamp"].replace(tzinfo=None) == datetime(2024, 1, 1)
    assert rows[("C2", "T2")]["load_timestamp"].replace(tzinfo=None) == datetime(2024, 1, 1)
    refresh_customer_360(spark, table, profiles, engagement, f"{scratch_dir}/again", run_ts=T2)
    assert {(r["customer_id"], r["txn_id"]) for r in spark.table(table).collect()} == set(rows)


def test_refresh_matches_duckdb_apart_from_load_times(spark, sf001):
    from lakecurate.plans.api import REFRESHED_ROWS_WITHOUT_LOAD_TIME_SQL, run_customer_360_refresh
    from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

    got = run_customer_360_refresh(spark, sf001).drop("load_timestamp")
    assert_same_rows(spark_rows(got), duck_rows(duck(sf001), REFRESHED_ROWS_WITHOUT_LOAD_TIME_SQL))


def test_invalid_bodies_are_quarantined(spark):
    from lakecurate.plans.api import parse_bodies

    good = ['[{"customer_id": "A"}, {"customer_id": "B"}]', ' {"customer_id": "C"}', '\n[\n{"customer_id": "D"}]\n', "[]"]
    bad = ['[{"customer_id": "E"}] text', '{"customer_id": "F"}{"customer_id": "G"}', "[{'customer_id': 'H'}]", '[{"customer_id": "I"', "", None]
    rows = [(i, "u", None, 200, "application/json", b) for i, b in enumerate(good + bad)]
    docs, quarantine = parse_bodies(spark.createDataFrame(rows, schemas.API_RESPONSE))
    assert sorted(r.customer_id for r in docs.collect()) == ["A", "B", "C", "D"]
    assert sorted(r.request_id for r in quarantine.collect()) == list(range(len(good), len(rows)))


def test_late_older_response_does_not_replace_a_newer_one(spark):
    def parsed(name, day, request):
        doc = spark.createDataFrame([("A", name, None, None, None, None, None)], schemas.CUSTOMER_DOCUMENT)
        return doc.selectExpr(f"timestamp'2024-01-{day:02}' AS fetched_at", f"{request}L AS request_id", "0 AS doc_index", "*")

    base = spark.createDataFrame([("A", "base", None, None, None, None, None)], schemas.CUSTOMER_DOCUMENT)
    once = upsert_profiles(base, parsed("new", 9, 1))
    assert upsert_profiles(once, parsed("late", 5, 2)).first().name == "new"
    assert upsert_profiles(once, parsed("newer", 10, 3)).first().name == "newer"


def test_refresh_twice_changes_nothing_and_empties_the_null_region(spark, scratch_dir):
    def docs(region):
        t = [("T", 5.0, "EUR", "x", "2024-01-01T00:00:00Z", "completed")]
        return spark.createDataFrame([("A", "n", region, None, None, t, None)], schemas.CUSTOMER_DOCUMENT)

    other = spark.createDataFrame([("B", "n", "EMEA", None, None, None, None)], schemas.CUSTOMER_DOCUMENT)
    none = spark.createDataFrame([], schemas.ENGAGEMENT_RECORD)
    customer_360(spark, docs(None).union(other), none, "refresh_null.t", f"{scratch_dir}/0", database_location=f"{scratch_dir}/db")
    update = docs("APAC").selectExpr("timestamp'2024-02-01' AS fetched_at", "1L AS request_id", "0 AS doc_index", "*")
    profiles = upsert_profiles(docs(None), update)
    seen = []
    for day in (1, 2):
        run_ts = datetime(2024, 6, day, tzinfo=timezone.utc)
        seen.append(sorted(map(repr, refresh_customer_360(spark, "refresh_null.t", profiles, none, f"{scratch_dir}/{day}", run_ts).collect())))
    assert seen[0] == seen[1] and len(seen[0]) == 2 and not any("region=None" in r for r in seen[0])
