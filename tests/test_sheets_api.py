"""Workbook consolidation and API body parsing on invented rows."""

from datetime import datetime

from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.plans.api import latest_documents, parse_bodies, upsert_profiles


def responses(spark):
    ts = datetime(2024, 1, 1, 0, 0)
    # Made-up API responses for the test: a list, a lone object, a truncated
    # body, escaped and raw non-ASCII text, and a server error.
    return spark.createDataFrame([
        (1, "u1", ts, 200, "application/json", '[{"customer_id": "C1", "name": "A"}, {"customer_id": "C2"}]'),
        (2, "u2", ts, 200, "application/json", '{\n  "customer_id": "C3",\n  "name": "B\\u00e9"\n}'),
        (3, "u3", ts, 200, "application/json", '[{"customer_id": "C4", "na'),
        (4, "u4", ts, 200, "application/json", '{"customer_id": "C5", "name": "Bé", "extra": 1}'),
        (5, "u5", ts, 500, "application/json", '{"error": "boom"}'),
    ], schemas.API_RESPONSE)


def test_parse_bodies(spark):
    docs, quarantine = parse_bodies(responses(spark))
    got = {(r["request_id"], r["doc_index"]): (r["customer_id"], r["name"]) for r in docs.collect()}
    assert got == {(1, 0): ("C1", "A"), (1, 1): ("C2", None), (2, 0): ("C3", "Bé"), (4, 0): ("C5", "Bé")}
    q = {(r["request_id"], r["reason"]) for r in quarantine.collect()}
    assert q == {(3, "unparseable_body"), (5, "status")}


def test_upsert_latest_wins_and_is_idempotent(spark):
    base = spark.createDataFrame([("C1", "old", None, None, None, None, None),
                                  ("C9", "keep", None, None, None, None, None)], schemas.CUSTOMER_DOCUMENT)
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    upd = spark.createDataFrame([("C1", "newer", t2, 7, 0), ("C1", "late", t1, 9, 0), ("C2", "ins", t1, 8, 1)],
                                "customer_id string, name string, fetched_at timestamp, request_id bigint, doc_index int")
    for c in ["region", "signup_date", "contact", "transactions", "preferences"]:
        upd = upd.withColumn(c, F.lit(None).cast(schemas.CUSTOMER_DOCUMENT[c].dataType))
    assert {r["customer_id"]: r["name"] for r in latest_documents(upd).collect()} == {"C1": "newer", "C2": "ins"}
    once = upsert_profiles(base, upd)
    rows = {r["customer_id"]: (r["source"], r["name"], r["request_id"]) for r in once.collect()}
    assert rows == {"C1": ("api", "newer", 7), "C2": ("api", "ins", 8), "C9": ("base", "keep", None)}
    twice = upsert_profiles(once, upd)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_profile_upsert_matches_duckdb_where_determined(spark, sf001):
    from lakecurate.plans.api import DETERMINED_PROFILES_SQL, run_customer_profile_upsert
    from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

    want = duck_rows(duck(sf001), DETERMINED_PROFILES_SQL)
    ids = {r[0] for r in want}
    got = [r for r in spark_rows(run_customer_profile_upsert(spark, sf001)) if r[0] in ids]
    assert_same_rows(got, want)
    assert len(ids) > 0.9 * spark.read.parquet(f"{sf001}/customer_records.parquet").select("customer_id").distinct().count()
