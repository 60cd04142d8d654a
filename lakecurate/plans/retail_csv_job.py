"""The retail job from the command line: a CSV export in, the published table and two reports out."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakecurate.plans.retail import RetailRun, read_retail_csv, retail_job, top_countries, top_customers
from lakecurate.session import run_folder
from lakecurate.sources.files import quote


def main(arguments: Sequence[str] | None = None, spark: SparkSession | None = None) -> RetailRun:
    """Runs the job; without a session, one with a Hive catalog is used."""
    parser = argparse.ArgumentParser(description="Clean a CSV export of invoice lines and publish it by country.")
    parser.add_argument("--input", required=True, help="CSV file or folder with the eight spreadsheet headers")
    parser.add_argument("--export", help="folder for the cleaned lines as CSV (default: under the staging folder)")
    parser.add_argument("--staging", help="folder for staged data (default: a new one for this run)")
    parser.add_argument("--database", default="retail")
    parser.add_argument("--database-location", help="folder of the database, if it has to be created")
    parser.add_argument("--table", default="invoice_lines")
    args = parser.parse_args(arguments)
    spark = spark or SparkSession.builder.appName("retail").enableHiveSupport().getOrCreate()
    return retail_job(
        spark,
        read_retail_csv(spark, args.input),
        f"{args.database}.{args.table}",
        args.staging or run_folder(spark, "retail"),
        export=args.export,
        database_location=args.database_location,
    )


if __name__ == "__main__":
    session = SparkSession.builder.appName("retail").enableHiveSupport().getOrCreate()
    run = main(spark=session)
    run.audit(session).show()
    published = session.table(quote(run.table))
    top_countries(published).show(truncate=False)
    top_customers(published).show(truncate=False)
