"""Approximate reports within their bounds; models checked by their own criteria."""

import math
from pyspark.sql import functions as F

from lakecurate.plans import customer_reports, retail, retail_reports


def test_quantiles_within_rank_error(spark, sf001):
    clean = retail.run_clean_retail(spark, sf001)
    got = {r["country"]: r for r in retail_reports.approx_invoice_value_quantiles(clean).collect()}
    totals = retail_reports.invoice_totals(clean).where(~F.col("is_cancellation"))
    by_country = {}
    for r in totals.select("country", "total").collect():
        by_country.setdefault(r["country"], []).append(r["total"])
    for country, values in by_country.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[country][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (country, q)


def test_session_quantiles_within_rank_error(spark, sf001):
    got = {r["device_type"]: r for r in customer_reports.run_approx_session_duration_quantiles(spark, sf001).collect()}
    eng = customer_reports.read_engagement(spark, sf001)
    s = eng.select(F.explode("sessions").alias("s")).where("s is not null and s.duration_sec is not null")
    by_type = {}
    for r in s.select(F.col("s.device.type").alias("t"), F.col("s.duration_sec").alias("d")).collect():
        by_type.setdefault(r["t"], []).append(r["d"])
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(values) if x == got[t][col]]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (t, q)


def test_distinct_estimates_within_five_percent(spark, sf001):
    clean = retail.run_clean_retail(spark, sf001)
    est = {(r["country"], r["month"]): r["customers_estimate"]
           for r in retail_reports.approx_customer_counts(clean).collect()}
    exact = (
        clean.where("invoice_date is not null and customer_id <> 'UNKNOWN'")
        .groupBy("country", F.trunc(F.to_date("invoice_date"), "month").alias("month"))
        .agg(F.countDistinct("customer_id").alias("n"))
    )
    exact = {(r["country"], r["month"]): r["n"] for r in exact.collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
