"""From uploaded workbook files to the published invoice lines in one job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakecurate import schemas
from lakecurate.plans.retail import RetailRun, retail_job
from lakecurate.plans.sheets import consolidate_and_export
from lakecurate.session import run_folder, warehouse_location
from lakecurate.sinks.files import parquet_stage
from lakecurate.sources.files import quote
from lakecurate.sources.workbook import decode_workbooks

YEARLY_SHEETS = ("Year A", "Year B")
WORKBOOK_TABLE = "retail.workbook_lines"


@dataclass
class WorkbookRun:
    """What one run produced: the retail run, data rows per sheet, and uploads that cannot be read."""

    retail: RetailRun
    sheet_rows: DataFrame
    unreadable: DataFrame


def retail_from_workbooks(
    spark: SparkSession,
    uploads: DataFrame,
    table: str,
    staging: str,
    sheets: Sequence[str] = YEARLY_SHEETS,
    database_location: str | None = None,
) -> WorkbookRun:
    """Stack the yearly sheets of ``uploads`` (``path``, ``content``), clean the lines, publish by country.

    The stacked lines are exported as CSV before they are cleaned. Lines equal
    in all eight values count once, so a file that is uploaded again changes
    nothing.
    """
    decoded = parquet_stage(decode_workbooks(uploads, sheets), f"{staging}/decoded")
    unreadable = parquet_stage(decoded.where("sheet is null").select("workbook"), f"{staging}/unreadable")
    lines, counts = consolidate_and_export(decoded.where("sheet is not null"), f"{staging}/stacked")
    run = retail_job(spark, lines.select(*schemas.RETAIL_COLUMNS), table, staging, database_location=database_location)
    return WorkbookRun(run, counts, unreadable)


def run_retail_from_workbooks(spark: SparkSession, folder: str, table: str = WORKBOOK_TABLE) -> DataFrame:
    """Publish the invoice lines of the workbooks in ``folder`` and return the table."""
    uploads = spark.read.parquet(f"{folder}/workbook_uploads.parquet")
    retail_from_workbooks(
        spark,
        uploads,
        table,
        run_folder(spark, "retail_from_workbooks"),
        database_location=warehouse_location(spark, table.split(".")[0]),
    )
    return spark.table(quote(table))
