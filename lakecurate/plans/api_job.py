"""From API addresses, or landed documents, to the published customer-360 table in one job.

All pages are fetched on executors and landed unchanged before anything parses
them. If a page could not be fetched, the job stops there: a table built from
part of the customers would look complete.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.plans.api import DOC_FIELDS, land_responses, parse_bodies
from lakecurate.plans.customers import Customer360Run, customer_360, read_customers_json, read_engagement_json
from lakecurate.session import run_folder
from lakecurate.sinks.files import parquet_stage
from lakecurate.sources.http import fetch_urls


class FetchFailed(RuntimeError):
    """Some pages could not be fetched; nothing was published."""


def fetch_customer_360(
    spark: SparkSession,
    addresses: DataFrame,
    engagement: DataFrame,
    table: str,
    staging: str,
    database_location: str | None = None,
    transport: Callable[[str, float], tuple[int, bytes]] | None = None,
) -> Customer360Run:
    """Fetch every address in column ``url`` and publish the customers found.

    Under ``staging`` stay the landed responses, the quarantine of bodies that
    do not parse, and the stages of the customer-360 job. An address listed
    twice is fetched once; NULL addresses are left out.
    """
    pages = fetch_urls(addresses.select("url").where("url is not null").distinct(), transport=transport)
    responses = pages.select(
        F.monotonically_increasing_id().alias("request_id"),
        "url",
        F.current_timestamp().alias("fetched_at"),
        "status",
        "body",
        "error",
    )
    landed = land_responses(responses, f"{staging}/landing")
    failed = landed.where("error is not null")
    missing = failed.count()
    if missing:
        example = failed.select(F.left("url", F.lit(200)), "error").first()
        raise FetchFailed(f"{missing} pages could not be fetched, such as {example[0]}: {example[1]}")
    documents, quarantine = parse_bodies(landed)
    run_quarantine = parquet_stage(quarantine, f"{staging}/quarantine")
    run = customer_360(
        spark, documents.select(*DOC_FIELDS), engagement, table, staging, database_location=database_location
    )
    run.counts["quarantined_pages"] = run_quarantine.count()
    return run


def main(arguments: Sequence[str] | None = None, spark: SparkSession | None = None) -> Customer360Run:
    """Command-line entry of the job; without a session, one with a Hive catalog is used."""
    parser = argparse.ArgumentParser(description="Fetch customer pages and publish the customer-360 table.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--addresses", help="text file or folder with one page address a line")
    source.add_argument("--customers", help="file or folder of customer documents as line-delimited JSON")
    parser.add_argument("--engagement", required=True, help="folder of engagement records as line-delimited JSON")
    parser.add_argument("--staging", help="folder for landed and staged data (default: a new one for this run)")
    parser.add_argument("--database", default="customer360")
    parser.add_argument("--database-location", help="folder of the database, if it has to be created")
    parser.add_argument("--table", default="curated_customers")
    args = parser.parse_args(arguments)
    spark = spark or SparkSession.builder.appName("customer-360").enableHiveSupport().getOrCreate()
    engagement = read_engagement_json(spark, args.engagement)
    table = f"{args.database}.{args.table}"
    staging = args.staging or run_folder(spark, "fetch_customer_360")
    if args.customers:
        customers = read_customers_json(spark, args.customers)
        return customer_360(spark, customers, engagement, table, staging, database_location=args.database_location)
    addresses = spark.read.text(args.addresses).select(F.trim("value").alias("url")).where("url <> ''")
    return fetch_customer_360(spark, addresses, engagement, table, staging, database_location=args.database_location)


if __name__ == "__main__":
    print(main().counts)
