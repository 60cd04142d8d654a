"""Fetching on executors, landing counts and the declared curated table."""

import os
from datetime import datetime

from lakecurate import schemas
from lakecurate.plans.api import api_landing_ingest
from lakecurate.sinks.files import declare_table, insert_by_name
from lakecurate.sources.http import fetch_urls


def test_fetch_round_trip_with_file_urls(spark, scratch_dir):
    # Made-up page bodies written for the test, including non-ASCII text.
    bodies = {f"page{i}.json": f'[{{"customer_id": "C{i}", "name": "Zoë {i}"}}]' for i in range(5)}
    for name, body in bodies.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write(body)
    urls = [f"file://{scratch_dir}/{n}" for n in bodies] + [f"file://{scratch_dir}/missing.json"]
    got = fetch_urls(spark.createDataFrame([(u,) for u in urls], "url string"), partitions=3).collect()
    by_url = {r["url"]: r for r in got}
    assert len(got) == 6
    for n, body in bodies.items():
        r = by_url[f"file://{scratch_dir}/{n}"]
        assert r["body"] == body and r["error"] is None
    assert by_url[f"file://{scratch_dir}/missing.json"]["error"] is not None


def test_landing_counts(spark, scratch_dir):
    ts = datetime(2024, 1, 1)
    responses = spark.createDataFrame([
        (1, "u", ts, 200, None, '[{"customer_id": "A"}, {"customer_id": "B"}]'),
        (2, "u", ts, 204, None, None),
        (3, "u", ts, 200, None, "[{"),
    ], schemas.API_RESPONSE)
    run = api_landing_ingest(responses, f"{scratch_dir}/land")
    assert run.counts == {"landed": 3, "parsed_responses": 1, "quarantined": 2}
    landed = spark.read.parquet(run.landing)
    assert sorted((r["request_id"], r["body"]) for r in landed.collect())[0][1].startswith('[{"customer_id": "A"}')


def test_declared_table_inserts_by_name(spark, scratch_dir):
    cols = [("b", "string"), ("n", "int"), ("p", "string")]
    declare_table(spark, "declared_test.t", cols, "p", location=f"{scratch_dir}/t")
    declare_table(spark, "declared_test.t", cols, "p", location=f"{scratch_dir}/t")
    df = spark.createDataFrame([("x", 5, "b1"), (None, 6, "b2")], "p string, n bigint, b string")
    out = insert_by_name(df, "declared_test.t", partition_cols=["p"])
    assert out.columns == ["b", "n", "p"]
    assert dict(out.dtypes)["n"] == "int"
    assert sorted(map(tuple, out.collect()), key=repr) == [("b1", 5, "x"), ("b2", 6, None)]
    insert_by_name(df, "declared_test.t", partition_cols=["p"])
    assert spark.table("declared_test.t").count() == 2
