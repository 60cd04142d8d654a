"""Adds newly uploaded workbook files to the published invoice lines.

A delivery is read and cleaned like a first load. Lines that the table holds
already are left out, so that a file may be delivered again, and only countries
with new lines are written anew, beside their old files.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.plans.retail import clean_retail, read_retail_lines, retail_job
from lakecurate.plans.sheets import consolidate_sheets
from lakecurate.plans.workbook_job import YEARLY_SHEETS
from lakecurate.session import run_folder, warehouse_location
from lakecurate.sinks.files import parquet_stage
from lakecurate.sinks.partitions import finish_replacement, in_partitions, replace_partitions
from lakecurate.sources.files import quote
from lakecurate.sources.workbook import decode_workbooks

REFRESHED_TABLE = "retail.refreshed_lines"

#: Groups of invoice numbers; those of a delivery are sent to every task.
INVOICE_GROUPS = 1 << 20


def lines_to_compare(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored lines that may belong to an invoice of ``lines``: all that do, and few others."""
    group = F.pmod(F.xxhash64("invoice_id"), F.lit(INVOICE_GROUPS))
    delivered = lines.select(group.alias("_group")).distinct()
    return stored.join(F.broadcast(delivered), group == F.col("_group"), "left_semi")


@dataclass
class Delivery:
    """Rows of the table before and after one delivery, and the uploads that can't be read."""

    rows_before: int
    rows_after: int
    unreadable: DataFrame


def add_delivery(
    spark: SparkSession, uploads: DataFrame, table: str, staging: str, sheets: Sequence[str] = YEARLY_SHEETS
) -> Delivery:
    """Add the invoice lines of ``uploads`` (``path``, ``content``) to the published ``table``.

    Every distinct line that the table lacks is added once; lines are equal if
    all columns are, NULLs included. If the job is stopped, a later delivery,
    this one again or another, first completes what was decided. The row counts
    are also kept under ``staging``.
    """
    finish_replacement(spark, table)
    stored = spark.table(quote(table))
    before = stored.count()
    decoded = parquet_stage(decode_workbooks(uploads, sheets), f"{staging}/decoded")
    unreadable = parquet_stage(decoded.where("sheet is null").select("workbook"), f"{staging}/unreadable")
    lines = clean_retail(consolidate_sheets(decoded.where("sheet is not null")).select(*schemas.RETAIL_COLUMNS))
    # An empty partition value is stored as NULL.
    lines = lines.withColumn("country", F.nullif("country", F.lit(""))).select(*stored.columns).distinct()
    lines = parquet_stage(lines, f"{staging}/lines")
    old = lines_to_compare(in_partitions(stored, lines.select("country").distinct()), lines).toDF(*[f"old_{c}" for c in stored.columns])
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in stored.columns])
    new = parquet_stage(lines.join(old, equal, "left_anti"), f"{staging}/new_lines")
    added = new.count()
    if added:
        countries = new.select("country").distinct()
        replace_partitions(new, table, countries, kept=in_partitions(stored, countries))
    counts = spark.createDataFrame([(before, before + added)], "rows_before long, rows_after long")
    parquet_stage(counts, f"{staging}/row_counts")
    return Delivery(before, before + added, unreadable)


def run_retail_refresh(spark: SparkSession, folder: str, table: str = REFRESHED_TABLE) -> DataFrame:
    """Publish the raw lines in ``folder``, then add its workbook uploads; returns the table."""
    staging = run_folder(spark, "retail_refresh")
    location = warehouse_location(spark, table.split(".")[0])
    retail_job(spark, read_retail_lines(spark, folder), table, f"{staging}/start", database_location=location)
    add_delivery(spark, spark.read.parquet(f"{folder}/workbook_uploads.parquet"), table, f"{staging}/delivery")
    return spark.table(quote(table))


def main(arguments: Sequence[str] | None = None, spark: SparkSession | None = None) -> Delivery:
    """Command-line entry: adds every workbook of a folder to a published table."""
    parser = argparse.ArgumentParser(description="Add uploaded workbooks to the published invoice lines.")
    parser.add_argument("--input", required=True, help="folder with .xlsx files")
    parser.add_argument("--database", default="retail")
    parser.add_argument("--table", default="invoice_lines")
    parser.add_argument("--staging", help="folder for staged data (default: a new one for this run)")
    args = parser.parse_args(arguments)
    spark = spark or SparkSession.builder.appName("retail-refresh").enableHiveSupport().getOrCreate()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True).load(args.input)
    return add_delivery(spark, files, f"{args.database}.{args.table}", args.staging or run_folder(spark, "retail_refresh"))


if __name__ == "__main__":
    delivery = main()
    print(f"rows before: {delivery.rows_before}, after: {delivery.rows_after}")
    delivery.unreadable.show(1000, truncate=False)
