"""Weekly demand and the merged history of profiles."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.plans.customer_history import create_history, history, merge_history
from lakecurate.plans.forecasts import demand_forecast
from lakecurate.plans.retail import run_clean_retail
from tests.test_customers import doc


@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_forecast_beats_the_last_week_and_knows_no_later_one(spark, request, name):
    clean = run_clean_retail(spark, request.getfixturevalue(name)).cache()
    rows = demand_forecast(clean).toPandas()
    weeks = sorted(rows["week_start"].unique())
    assert len(weeks) == 8 and rows.groupby("product_id").size().eq(8).all()
    assert rows["forecast_units"].between(0, 1e9).all() and all(w.weekday() == 0 for w in weeks)
    units = clean.where("quantity between 1 and 10000").groupBy("product_id", F.trunc("invoice_date", "week").alias("w")).agg(F.sum("quantity").alias("n"))
    sold = {(r.product_id, r.w): r.n for r in units.collect()}
    tested = rows[rows["week_start"] < weeks[4]]
    assert all(sold.get((r.product_id, r.week_start), 0) == r.actual_units for r in tested.itertuples())
    assert rows[rows["week_start"] >= weeks[4]]["actual_units"].isna().all()
    naive = sum((sold.get((r.product_id, weeks[0] - timedelta(weeks=1)), 0) - r.actual_units) ** 2 for r in tested.itertuples())
    assert ((tested["forecast_units"] - tested["actual_units"]) ** 2).sum() <= naive
    changed = clean.withColumn("quantity", F.when(F.col("invoice_date") >= F.lit(weeks[0]), 9).otherwise(F.col("quantity")))
    again = demand_forecast(changed).toPandas()
    key = ["product_id", "week_start"]
    both = tested.merge(again, on=key)
    assert len(both) == len(tested) and (both["forecast_units_x"] == both["forecast_units_y"]).all()


def test_forecast_of_no_lines_and_of_new_products(spark):
    clean = spark.createDataFrame([("A", "2024-06-03 10:00:00", 4)], "product_id string, invoice_date string, quantity int")
    clean = clean.withColumn("invoice_date", F.to_timestamp("invoice_date"))
    assert demand_forecast(clean).count() == 0 and demand_forecast(clean.limit(0)).count() == 0
    older = clean.union(clean.selectExpr("'B'", "invoice_date - interval 35 days", "quantity"))
    assert {(r.product_id, r.forecast_units) for r in demand_forecast(older).where("actual_units is not null").collect()} == {("B", 4.0)}


def test_history_does_not_depend_on_the_order_of_arrival(spark, scratch_dir):
    def named(customer, name):
        return (customer, name, *doc(customer, [])[2:])

    def version(name, day, request, customer="A"):
        one = spark.createDataFrame([named(customer, name)], schemas.CUSTOMER_DOCUMENT)
        return one.selectExpr(f"timestamp'2024-01-{day:02}' AS fetched_at", f"{request}L AS request_id", "0 AS doc_index", "*")

    base = spark.createDataFrame([named("A", "x"), named("A", "y"), named("A", "x"), named("B", "b")], schemas.CUSTOMER_DOCUMENT)
    # The version of day 5 repeats that of day 1, until the late one of day 3 arrives; on day 9 the higher request counts.
    arrivals = [version("p", 1, 1), version("p", 5, 2), version("q", 3, 9), version("r", 9, 5), version("s", 9, 4), version("n", 2, 3, "C")]
    create_history(spark, "history_test.t", base, f"{scratch_dir}/t", buckets=4)
    for i, a in enumerate([*arrivals, arrivals[2]]):
        merge_history(spark, "history_test.t", a, f"{scratch_dir}/{i}")
    got = history(spark.table("history_test.t")).selectExpr("customer_id", "day(valid_from)", "day(valid_to)", "name").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("A", None, 1, "x"), ("A", None, 1, "y"), ("A", 1, 3, "p"), ("A", 3, 5, "q"), ("A", 5, 9, "p"), ("A", 9, None, "r"),
        ("B", None, None, "b"), ("C", 2, None, "n")], key=repr)
