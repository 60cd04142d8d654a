"""The history of customer profiles: every version the API delivered, and when it was valid.

The stored table holds the last version of each customer and receive time, in
hash buckets, also where a version repeats the one before: a late response in
between can make it a change. ``shown`` marks the versions that are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.functions.columns import hash_bucket
from lakecurate.plans.api import PARSED_DOCUMENTS_SQL, parsed_updates
from lakecurate.plans.customers import read_customers
from lakecurate.session import run_folder, warehouse_location
from lakecurate.sinks.files import ensure_database, parquet_stage, publish_partitioned
from lakecurate.sinks.partitions import finish_replacement, in_partitions, replace_partitions, set_properties, table_properties
from lakecurate.sources.files import quote

HISTORY_TABLE = "customer360.profile_history"
BUCKETS = 16

#: Output name and path of each field that makes up a profile.
PROFILE = {
    "name": "name",
    "region": "region",
    "signup_date": "signup_date",
    "email": "contact.email",
    "phone": "contact.phone",
    "city": "contact.address.city",
    "country": "contact.address.country",
    "newsletter_opt_in": "preferences.newsletter",
}
_STORED = ["customer_id", "fetched_at", "request_id", "doc_index", *PROFILE]


def profile_versions(documents: DataFrame) -> DataFrame:
    """The profile in each document; documents without a receive time give base versions."""
    for column, kind in (("fetched_at", "timestamp"), ("request_id", "bigint"), ("doc_index", "int")):
        if column not in documents.columns:
            documents = documents.withColumn(column, F.lit(None).cast(kind))
    fields = [F.col(path).alias(name) for name, path in PROFILE.items()]
    return documents.where("customer_id is not null").select("customer_id", "fetched_at", "request_id", "doc_index", *fields)


def _dated(versions: DataFrame) -> DataFrame:
    """One row per base profile and per customer and receive time, with ``valid_to`` and ``shown``."""
    base = versions.where("fetched_at is null").distinct()
    order = F.struct("request_id", "doc_index")
    last = versions.where("fetched_at is not null").groupBy("customer_id", "fetched_at")
    api = last.agg(F.max_by(F.struct(*_STORED[2:]), order).alias("v")).select("customer_id", "fetched_at", "v.*")
    by_time = Window.partitionBy("customer_id").orderBy(F.col("fetched_at").asc_nulls_first())
    profile = F.struct(*PROFILE)
    repeated = F.lag("fetched_at").over(by_time).isNotNull() & F.lag(profile).over(by_time).eqNullSafe(profile)
    marked = base.unionByName(api).withColumn("shown", F.col("fetched_at").isNull() | ~repeated)
    # The next change, which for every base version is the first one of the API.
    later = Window.partitionBy("customer_id").orderBy(F.col("fetched_at").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    change = F.when(F.col("shown"), F.col("fetched_at"))
    return marked.withColumn("valid_to", F.min(change).over(later)).select(*_STORED, "valid_to", "shown")


def create_history(spark: SparkSession, table: str, documents: DataFrame, location: str | None = None, buckets: int = BUCKETS) -> None:
    """Create (or reset) the stored history from base documents."""
    rows = _dated(profile_versions(documents)).withColumn("bucket", hash_bucket("customer_id", buckets))
    publish_partitioned(rows, table, "bucket", location=location)
    set_properties(spark, table, {"lakecurate.buckets": str(buckets)})


def merge_history(spark: SparkSession, table: str, documents: DataFrame, staging: str) -> DataFrame:
    """Merge parsed API documents into the stored history and return the table.

    Only buckets of customers with a version that the table lacks are written
    anew; a late version takes its place by receive time, and merging the same
    documents again changes nothing.
    """
    finish_replacement(spark, table)
    stored = spark.table(quote(table))
    bucket = hash_bucket("customer_id", int(table_properties(spark, table)["lakecurate.buckets"]))
    arrived = parquet_stage(profile_versions(documents).where("fetched_at is not null").withColumn("bucket", bucket), f"{staging}/arrived")
    known = in_partitions(stored, arrived.select("bucket").distinct()).select("customer_id", "fetched_at", F.struct("request_id", "doc_index").alias("known"))
    lacking = arrived.join(known, ["customer_id", "fetched_at"], "left").where("known is null or struct(request_id, doc_index) > known")
    new = parquet_stage(lacking.select(*_STORED, "bucket"), f"{staging}/new")
    touched = new.select("bucket").distinct()
    if not touched.isEmpty():
        versions = in_partitions(stored, touched).select(*_STORED).union(new.select(*_STORED))
        replace_partitions(_dated(versions).withColumn("bucket", bucket), table, touched)
    return spark.table(quote(table))


def history(stored: DataFrame) -> DataFrame:
    """The versions of a stored history with the time from and until which each was valid."""
    return stored.where("shown").select("customer_id", F.col("fetched_at").alias("valid_from"), "valid_to", *PROFILE)


def run_customer_history(spark: SparkSession, folder: str, table: str = HISTORY_TABLE) -> DataFrame:
    """Store the base profiles of ``folder``, merge its API responses into them and return the history."""
    staging = run_folder(spark, "customer_history")
    database = table.split(".")[0]
    ensure_database(spark, database, warehouse_location(spark, database))
    create_history(spark, table, read_customers(spark, folder))
    return history(merge_history(spark, table, parsed_updates(spark, folder), staging))


# DuckDB statement of the history over views named customer_records and api_responses.

_PROFILE_SQL = "name, region, signup_date, contact.email AS email, contact.phone AS phone, contact.address.city AS city, contact.address.country AS country, preferences.newsletter AS newsletter_opt_in"

CUSTOMER_HISTORY_SQL = f"""
WITH a AS (
  SELECT customer_id, fetched_at, {_PROFILE_SQL} FROM ({PARSED_DOCUMENTS_SQL}) WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, fetched_at ORDER BY request_id DESC, doc_index DESC) = 1
),
changed AS (
  SELECT * FROM a
  WINDOW w AS (PARTITION BY customer_id ORDER BY fetched_at)
  QUALIFY row_number() OVER w = 1 OR lag(row({", ".join(PROFILE)})) OVER w IS DISTINCT FROM row({", ".join(PROFILE)})
)
SELECT customer_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY customer_id ORDER BY fetched_at) AS valid_to, {", ".join(PROFILE)}
FROM changed
UNION ALL
SELECT b.customer_id, NULL, first.fetched_at, {", ".join(PROFILE)}
FROM (SELECT DISTINCT customer_id, {_PROFILE_SQL} FROM customer_records WHERE customer_id IS NOT NULL) b
LEFT JOIN (SELECT customer_id, min(fetched_at) AS fetched_at FROM a GROUP BY 1) first ON first.customer_id = b.customer_id
"""
