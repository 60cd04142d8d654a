"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from lakecurate.plans import (
    api,
    customers,
    retail,
)
from lakecurate.streaming import landing
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", ["curate_customers", "customer_360", "publish_declared_curated"])
def test_curated_rows_match_duckdb_apart_from_load_time(spark, sf001, name):
    runs = {
        "curate_customers": customers.run_curate_customers,
        "customer_360": customers.run_customer_360,
        "publish_declared_curated": api.run_publish_declared_curated,
    }
    got = runs[name](spark, sf001)
    stamps = got.select("load_timestamp").distinct().count()
    assert stamps == 1
    cols = [c for c in got.columns if c != "load_timestamp"]
    region = "nullif(region, '') AS region" if name != "curate_customers" else "region"
    sql = f"SELECT {', '.join(c if c != 'region' else region for c in cols)} FROM ({customers.CURATED_ROWS_SQL})"
    assert_same_rows(spark_rows(got.select(*cols)), duck_rows(duck(sf001), sql))
