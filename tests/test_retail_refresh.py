"""Deliveries of made-up workbooks to a published table of invoice lines."""

import tracemalloc

from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.plans.retail import retail_job, run_retail_publish
from lakecurate.plans.retail_refresh import lines_to_compare, main, run_retail_refresh
from lakecurate.plans.workbook_job import run_retail_from_workbooks
from lakecurate.sources.workbook import iter_sheet_rows
from tests.test_workbook import write_xlsx

HEADERS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def row(number, *values):
    cell = '<c r="{}{}" t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(cell.format(c, number, v) for c, v in zip("ABCDEFGH", values) if v is not None)


def test_deliveries_add_each_new_line_once(spark, scratch_dir):
    day = "2024-01-02 03:04:05"
    lines = [("1", "A", "mug", 2, day, 1.0, None, "Land"), ("2", "A", None, 1, day, 1.0, 7.0, None), ("3", "B", "cup", 1, day, 1.0, 7.0, "Isle")]
    raw = spark.createDataFrame(lines, schemas.RETAIL_LINE)
    retail_job(spark, raw, "refresh_lines.t", f"{scratch_dir}/start", database_location=f"{scratch_dir}/db")

    def files():
        return {r[0] for r in spark.table("refresh_lines.t").where("country = 'Isle'").select("_metadata.file_path").collect()}

    isle = files()
    known = [row(2, "1", "A", "mug", "2", day, "1", None, "Land"), row(3, "2", "A", None, "1", day, "1", "7", None)]
    new = [row(4, "2", "A", " mug", "1", day, "1", "7", None), row(5, "9", "C", "jug", "1", day, "4", "7", "New"), row(6, "9", "C", "jug", "1", day, "4", "7", "New")]
    write_xlsx(f"{scratch_dir}/a.xlsx", {"Year A": [row(1, *HEADERS), *known, *new], "Year B": [row(1, *HEADERS), row(2, "9", "C", "jug", "1", day, "4", "7", "New")]})
    with open(f"{scratch_dir}/cut.xlsx", "wb") as f:
        f.write(open(f"{scratch_dir}/a.xlsx", "rb").read()[:900])
    for attempt, before in (("first", 3), ("again", 5)):
        run = main(["--input", scratch_dir, "--database", "refresh_lines", "--table", "t", "--staging", f"{scratch_dir}/{attempt}"], spark)
        assert (run.rows_before, run.rows_after) == (before, 5)
        assert [r.workbook.rsplit("/", 1)[-1] for r in run.unreadable.collect()] == ["cut.xlsx"]
        table = spark.table("refresh_lines.t")
        assert table.columns[-1] == "country" and table.count() == 5
        assert table.where(F.col("country") == "New").count() == 1 and table.where("country is null").count() == 2
    assert files() == isle


def test_only_lines_of_delivered_invoices_are_compared(spark):
    stored = spark.range(5000).selectExpr("string(id) as invoice_id").union(spark.sql("select string(null)"))
    delivered = spark.createDataFrame([("7",), ("7",), ("new",), (None,)], "invoice_id string")
    left = {r[0] for r in lines_to_compare(stored, delivered).collect()}
    assert {"7", None} <= left and len(left) < 10


def test_refreshed_table_holds_both_sources_once(spark, odd_dir):
    start = [tuple(r) for r in run_retail_publish(spark, odd_dir).collect()]
    uploaded = {tuple(r) for r in run_retail_from_workbooks(spark, odd_dir).collect()}
    got = [tuple(r) for r in run_retail_refresh(spark, odd_dir).collect()]
    assert uploaded - set(start)
    assert sorted(map(repr, got)) == sorted(map(repr, [*start, *(uploaded - set(start))]))


def test_memory_for_a_workbook_does_not_grow_with_its_rows(scratch_dir):
    peaks = []
    for count in (2_000, 20_000):
        write_xlsx(f"{scratch_dir}/{count}.xlsx", {"Year A": [row(i, *[f"{i}-{c}" for c in "ABCDEFGH"]) for i in range(1, count)]})
        with open(f"{scratch_dir}/{count}.xlsx", "rb") as f:
            data = f.read()
        tracemalloc.start()
        assert sum(1 for _ in iter_sheet_rows("w", data)) == count - 1
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
