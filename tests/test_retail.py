"""Retail cleaning decisions and file round trips on hand-built lines."""


from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.functions.columns import line_total, normalize_id
from lakecurate.plans import retail
from lakecurate.plans.retail import clean_retail, lines_by_country, read_retail_csv, retail_job, retail_quarantine
from lakecurate.sinks.files import csv_export


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.RETAIL_LINE)


def test_validity_rules(spark):
    raw = lines(spark, [
        ("1", "A", "x", -2, "2024-01-01 10:00:00", 1.0, 1.0, "L"),
        ("2", "A", "x", 0, "2024-01-01 10:00:00", 1.0, 1.0, "L"),
        ("3", "A", "x", None, "2024-01-01 10:00:00", 1.0, 1.0, "L"),
        ("4", "A", "x", 1, "2024-01-01 10:00:00", 0.0, 1.0, "L"),
        ("5", "A", "x", 1, "2024-01-01 10:00:00", -1.0, 1.0, "L"),
        ("6", "A", "x", 1, "2024-01-01 10:00:00", None, 1.0, "L"),
        ("6", "A", "x", 1, "2024-01-01 10:00:00", None, 1.0, "L"),
    ])
    kept = sorted(r["invoice_id"] for r in clean_retail(raw).collect())
    assert kept == ["1", "4"]
    reasons = {r["invoice"]: r["reason"] for r in retail_quarantine(raw).collect()}
    assert reasons == {"2": "zero_quantity", "3": "null_quantity", "5": "negative_price", "6": "null_price"}
    assert retail_quarantine(raw).count() == 4


def test_ids_totals_and_dates(spark):
    df = spark.createDataFrame(
        [(12345.0, 1, 1.005, "2024-01-01 10:00:00"), (12345678.0, 2, 0.5, "not recorded"),
         (1.5, 1, 1.0, "01/02/2024 10:00"), (None, 1, 1.0, None), (1e20, 1, 1.0, None), (-7.0, 1, 1.0, None)],
        "cid double, q int, p double, d string",
    )
    out = df.select(normalize_id("cid").alias("id"), line_total("q", "p").alias("t")).collect()
    assert [r["id"] for r in out] == ["12345", "12345678", "1.5", "UNKNOWN", "100000000000000000000", "-7"]
    assert out[0]["t"] == 1.01
    raw = lines(spark, [("9", "A", "x", 1, "not a date", 1.0, None, "L")])
    row = clean_retail(raw).first()
    assert row["invoice_date"] is None and row["customer_id"] == "UNKNOWN"


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    tricky = ' a "quoted", comma\nnew line  '
    raw = lines(spark, [("1", "A", tricky, 1, "2024-01-01 10:00:00", 2.5, 7.0, "Land")])
    clean = clean_retail(raw)
    path = f"{scratch_dir}/export"
    csv_export(clean, path)
    back = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .schema(clean.schema).csv(path)
    )
    assert back.first()["product_name"] == tricky
    assert back.count() == 1


def test_csv_source_maps_headers(spark, scratch_dir):
    path = f"{scratch_dir}/in.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n')
        f.write('1,A,"say ""hi"", ok",3,2024-01-01 10:00:00,1.5,12.0,Land\n')
    raw = read_retail_csv(spark, path)
    assert raw.columns == schemas.RETAIL_COLUMNS
    assert raw.first()["description"] == 'say "hi", ok'


def test_retail_job_counts_and_table(spark, scratch_dir):
    raw = lines(spark, [
        ("1", "A", "x", 1, "2024-01-01 10:00:00", 1.0, 1.0, None),
        ("1", "A", "x", 1, "2024-01-01 10:00:00", 1.0, 1.0, None),
        ("2", "B", "y", 0, "2024-01-01 10:00:00", 1.0, 1.0, "L"),
        ("3", "B", "y", 2, "2024-01-01 10:00:00", 1.0, None, "L"),
    ])
    run = retail_job(spark, raw, "retail_test.lines", f"{scratch_dir}/run")
    assert run.counts == {"raw": 4, "distinct": 3, "clean": 2, "published": 2}
    table = spark.table("retail_test.lines")
    assert table.columns[-1] == "country"
    assert sorted(r["country"] or "" for r in table.collect()) == ["", "L"]
    assert spark.read.parquet(run.quarantine).count() == 1
    again = retail_job(spark, raw, "retail_test.lines", f"{scratch_dir}/run2")
    assert again.counts["published"] == 2


def test_inconsistent_invoices(spark):
    from lakecurate.plans.retail import inconsistent_invoices

    raw = lines(spark, [
        ("1", "A", "x", 1, "2024-01-01 10:00:00", 1.0, 5.0, "L"),
        ("1", "B", "x", 1, "not recorded", 1.0, None, None),
        ("2", "A", "x", 1, "2024-01-01 10:00:00", 1.0, 5.0, "L"),
        ("2", "B", "x", 1, "2024-01-01 10:00:00", 1.0, 6.0, "L"),
    ])
    got = [tuple(r) for r in inconsistent_invoices(raw).collect()]
    assert got == [("2", 2, 2, 1, 1)]


def test_more_lines_make_more_partitions_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(retail, "LINES_PER_PARTITION", 50)
    raw = lines(spark, [(str(i), "A", "x", 1, "2024-01-01 10:00:00", 1.0, 1.0, "L") for i in range(5000)])
    held = clean_retail(raw).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert held[0] < 150 and held[1] == 5000


def test_one_shuffle_serves_comparing_and_publishing_by_country(spark, monkeypatch, capsys):
    monkeypatch.setattr(retail, "LINES_PER_PARTITION", 100)
    monkeypatch.setattr(retail, "LEAST_LINES", 1)
    countries = ["Home"] * 6 + ["Isle", "Land", "", None]
    rows = [(str(i), "A", "x", 1, "2024-01-01 10:00:00", 1.0, 1.0, countries[i % 10]) for i in range(2000)]
    placed = lines_by_country(lines(spark, rows * 2))
    held = placed.groupBy(F.spark_partition_id().alias("p")).agg(F.count("part").alias("n"), F.count_distinct(F.coalesce("country", F.lit("-"))).alias("countries")).collect()
    assert len(held) == 40 and max(r["n"] for r in held) < 200
    assert sum(r["countries"] for r in held) <= 40 + 5
    assert placed.distinct().count() == 2000
    placed.distinct().explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1
