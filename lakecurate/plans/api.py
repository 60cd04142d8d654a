"""Customer API responses: landing, parsing, profile upserts and the refresh
of the published customer-360 table.

Recorded responses are landed unchanged before anything parses them, so a
failed parse or a rerun never needs the API again. Successful bodies hold a
JSON array of customer documents (or a single document); failed responses and
unparseable bodies are quarantined with their request ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import schemas
from lakecurate.functions.columns import hash_bucket
from lakecurate.plans.customers import (
    CURATED_COLUMNS,
    curate_customers,
    customer_360,
    engagement_rollup,
    flatten_transactions,
    read_customers,
    read_engagement,
)
from lakecurate.session import observed, run_folder, run_timestamp, warehouse_location
from lakecurate.sinks.files import ensure_database, parquet_stage, publish_declared, publish_partitioned
from lakecurate.sinks.partitions import (
    finish_replacement,
    fresh_folder,
    in_partitions,
    partition_columns,
    replace_partitions,
    set_properties,
    table_properties,
)
from lakecurate.sources.files import quote, read_table
from lakecurate.sources.http import fetch_urls

DOC_FIELDS = [f.name for f in schemas.CUSTOMER_DOCUMENT.fields]

#: What orders the versions of a customer's document, newest last.
VERSION = ["fetched_at", "request_id", "doc_index"]

PARSED_COLUMNS = ["request_id", "fetched_at", "doc_index"] + DOC_FIELDS


def read_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded API responses with the declared schema."""
    return read_table(spark, folder, "api_responses", schemas.API_RESPONSE)


def land_responses(responses: DataFrame, landing: str) -> DataFrame:
    """Write every response, body unchanged (UTF-8 text in Parquet), and read it back.

    Parquet keeps multi-line bodies intact, which line-oriented text files
    cannot, and lets the parse step read only the columns it needs.
    """
    return parquet_stage(responses, landing)


def parse_bodies(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed responses into parsed documents and quarantined responses.

    Only status 200 bodies are parsed; an array gives one document per element
    (``doc_index`` from 0) and a single object one document. Non-200
    responses and bodies that are not valid JSON go to the quarantine with
    request id, url, status and reason.
    """
    # As the value of a field, a body must be one whole JSON value: text after it is an error.
    wrapped = F.concat(F.lit('{"d":'), F.col("body"), F.lit("}"))
    strict = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    one = T.StructType([T.StructField("d", schemas.CUSTOMER_DOCUMENT)])
    many = T.StructType([T.StructField("d", T.ArrayType(schemas.CUSTOMER_DOCUMENT))])
    is_array = F.ltrim(F.translate("body", "\t\r\n", "   ")).startswith("[")
    single = F.from_json(wrapped, one, strict)["d"]
    docs = F.when(is_array, F.from_json(wrapped, many, strict)["d"]).when(single.isNotNull(), F.array(single))
    ok = landed.where(F.col("status") == 200).select("request_id", "url", "status", "fetched_at", docs.alias("docs"))
    parsed = ok.where(F.col("docs").isNotNull()).select(
        "request_id", "fetched_at", F.posexplode("docs").alias("doc_index", "d")
    ).select("request_id", "fetched_at", F.col("doc_index").cast("int").alias("doc_index"), "d.*")
    failed = landed.where(F.col("status") != 200).select(
        "request_id", "url", "status", F.lit("status").alias("reason")
    )
    unparseable = ok.where(F.col("docs").isNull()).select(
        "request_id", "url", "status", F.lit("unparseable_body").alias("reason")
    )
    return parsed, failed.unionByName(unparseable)


@dataclass
class LandingRun:
    """Where one landing run put its files, and its counts."""

    landing: str
    parsed: str
    quarantine: str
    counts: dict = field(default_factory=dict)


def api_landing_ingest(responses: DataFrame, folder: str) -> LandingRun:
    """Land responses, then parse from the landed files and quarantine failures.

    Counts of landed, parsed and quarantined responses are collected while
    the files are written.
    """
    obs_landed = Observation("landed")
    obs_q = Observation("quarantined")
    landed = land_responses(
        responses.observe(obs_landed, F.count(F.lit(1)).alias("rows")), f"{folder}/landing"
    )
    parsed, quarantine = parse_bodies(landed)
    parsed_path = f"{folder}/documents"
    quarantine_path = f"{folder}/quarantine"
    parsed.write.mode("overwrite").parquet(parsed_path)
    quarantine.observe(obs_q, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(quarantine_path)
    spark = responses.sparkSession
    parsed_responses = spark.read.parquet(parsed_path).select(F.count_distinct("request_id").alias("n")).first()["n"]
    counts = {
        "landed": observed(obs_landed).get("rows", 0),
        "parsed_responses": parsed_responses,
        "quarantined": observed(obs_q).get("rows", 0),
    }
    return LandingRun(landing=f"{folder}/landing", parsed=parsed_path, quarantine=quarantine_path, counts=counts)


def latest_documents(updates: DataFrame) -> DataFrame:
    """The latest parsed document per customer id by (fetched_at, request_id, doc_index).

    ``max_by`` is an ordinary aggregate, so it combines map-side and a
    customer fetched many times costs one row per task before the shuffle.
    """
    version = F.struct("fetched_at", "request_id", "doc_index")
    payload = F.struct(*[F.col(c) for c in VERSION + DOC_FIELDS])
    return (
        updates.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by(payload, version).alias("u"))
        .select("u.*")
    )


def one_document_per_id(docs: DataFrame) -> DataFrame:
    """One document per non-NULL customer id; among differing versions, a fixed pick.

    The pick is the version with the greatest hash, so reruns choose the same.
    """
    payload = F.struct(*[F.col(c) for c in DOC_FIELDS])
    return (
        docs.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by(payload, F.xxhash64(payload)).alias("d"))
        .select("d.*")
    )


def upsert_profiles(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into base documents by customer id, whole documents replacing.

    ``base`` may already be a merged table (with ``source`` and the version
    columns); then merging the same updates again changes nothing, and a late
    response that is older than the stored document does not replace it.
    """
    if "source" not in base.columns:
        base = one_document_per_id(base).select(
            "customer_id",
            F.lit("base").alias("source"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("bigint").alias("request_id"),
            F.lit(None).cast("int").alias("doc_index"),
            *[c for c in DOC_FIELDS if c != "customer_id"],
        )
    latest = latest_documents(updates)
    b = base.alias("b")
    u = latest.alias("u")
    joined = b.join(u, F.col("b.customer_id") == F.col("u.customer_id"), "full")
    stored, new = (F.struct(*[F.col(f"{side}.{c}") for c in VERSION]) for side in "bu")
    has_u = F.col("u.customer_id").isNotNull() & (F.col("b.request_id").isNull() | (new >= stored))
    return joined.select(
        F.coalesce(F.col("u.customer_id"), F.col("b.customer_id")).alias("customer_id"),
        F.when(has_u, F.lit("api")).otherwise(F.col("b.source")).alias("source"),
        *[F.when(has_u, F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in VERSION],
        *[
            F.when(has_u, F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c)
            for c in DOC_FIELDS
            if c != "customer_id"
        ],
    )


PROFILE_COLUMNS = ["customer_id", "source", "request_id", "doc_index"] + [c for c in DOC_FIELDS if c != "customer_id"]


#: Hash buckets of the stored profiles, and of each region of a customer-360 table that is refreshed.
PROFILE_BUCKETS, REGION_BUCKETS = 32, 8


def create_profile_table(
    spark: SparkSession, table: str, base_docs: DataFrame, location: str, buckets: int = PROFILE_BUCKETS
) -> None:
    """Create (or reset) the stored profile table from base documents, in hash buckets of the customer id."""
    none = base_docs.limit(0).selectExpr(
        "cast(null as timestamp) as fetched_at", "0L as request_id", "0 as doc_index", *DOC_FIELDS
    )
    rows = upsert_profiles(base_docs, none).withColumn("bucket", hash_bucket("customer_id", buckets))
    publish_partitioned(rows, table, "bucket", location=location)
    set_properties(spark, table, {"lakecurate.buckets": str(buckets)})


def merge_profiles_into_table(spark: SparkSession, table: str, updates: DataFrame, staging: str) -> DataFrame:
    """Merge updates into the stored profile table (update or insert by customer id).

    Only buckets of customers with a version newer than the stored one are
    read whole and written anew, beside the old ones, which stay in place until
    the new ones are complete. Returns the updates that were applied.
    """
    finish_replacement(spark, table)
    buckets = int(table_properties(spark, table)["lakecurate.buckets"])
    stored = spark.table(quote(table))
    latest = parquet_stage(latest_documents(updates).withColumn("bucket", hash_bucket("customer_id", buckets)), f"{staging}/latest")
    versions = in_partitions(stored, latest.select("bucket").distinct()).select("customer_id", F.struct(*VERSION).alias("stored"))
    newer = F.col("stored.request_id").isNull() | (F.struct(*VERSION) > F.col("stored"))
    applied = parquet_stage(latest.join(versions, "customer_id", "left").where(newer).drop("stored"), f"{staging}/applied")
    touched = applied.select("bucket").distinct()
    if not touched.isEmpty():
        merged = upsert_profiles(in_partitions(stored, touched).drop("bucket"), applied.drop("bucket"))
        replace_partitions(merged.withColumn("bucket", hash_bucket("customer_id", buckets)), table, touched)
    return applied.drop("bucket")


#: Table property with the folder of the document versions that a customer-360 table holds.
APPLIED = "lakecurate.applied_versions"


def refresh_customer_360(
    spark: SparkSession,
    table: str,
    profiles: DataFrame,
    engagement: DataFrame,
    staging: str,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Rewrite the published customer-360 table for customers with updates.

    A customer counts as updated if the profile is newer than the version that
    the table holds, which is remembered beside it; so a second run with the
    same profiles changes nothing. Only partitions that hold an updated
    customer's old or new rows are replaced: inside them the rows of other
    customers are copied unchanged, load time included. A table that is also
    partitioned on ``bucket`` has few other rows to copy.

    A stop leaves the old rows or, once all new ones are written, a replacement
    that the next run completes first.
    """
    run_ts = run_ts or run_timestamp()
    finish_replacement(spark, table)
    properties = table_properties(spark, table)
    current = spark.table(quote(table))
    updated = profiles.where(F.col("source") == "api").select(*VERSION, *DOC_FIELDS)
    known = None
    if APPLIED in properties:
        known = spark.read.parquet(properties[APPLIED])
        before = known.select("customer_id", F.struct(*VERSION).alias("before"))
        updated = updated.join(before, "customer_id", "left").where("before is null or struct(fetched_at, request_id, doc_index) > before")
    updated = parquet_stage(updated.select(*VERSION, *DOC_FIELDS), f"{staging}/updated")
    ids = updated.select("customer_id").distinct()
    if ids.isEmpty():
        return current
    rollup = engagement_rollup(engagement.join(ids, "customer_id", "left_semi"))
    fresh = curate_customers(flatten_transactions(updated.select(*DOC_FIELDS)), rollup, run_ts)
    # An empty partition value is stored as NULL.
    fresh = fresh.withColumn("region", F.nullif("region", F.lit("")))
    columns = partition_columns(spark, table)
    old = current
    if "bucket" in columns:
        buckets = int(properties["lakecurate.buckets"])
        fresh = fresh.withColumn("bucket", hash_bucket("customer_id", buckets))
        old = in_partitions(current, ids.select(hash_bucket("customer_id", buckets).alias("bucket")).distinct())
    fresh = parquet_stage(fresh.select(*current.columns), f"{staging}/fresh_rows")
    touched = old.join(ids, "customer_id", "left_semi").select(*columns).union(fresh.select(*columns)).distinct()
    touched = parquet_stage(touched, f"{staging}/touched")
    kept = in_partitions(current, touched).join(ids, "customer_id", "left_anti")
    folder = fresh_folder(spark, table)
    versions = updated.select("customer_id", *VERSION)
    if known is not None:
        versions = versions.union(known.join(ids, "customer_id", "left_anti").select(*versions.columns))
    versions.write.parquet(f"{folder}/versions")
    replace_partitions(kept.unionByName(fresh), table, touched, folder, {APPLIED: f"{folder}/versions"})
    return spark.table(quote(table))


CUSTOMER_360_REFRESH_TABLE = "customer360.curated_customers_refreshed"
PROFILE_TABLE = "customer360.customer_profiles"
DECLARED_TABLE = "customer360.curated_declared"


def api_fetch_summary(responses: DataFrame) -> DataFrame:
    """Per URL: fetches by outcome, first and last receive time, latest status.

    Pages are often fetched more than once (retries, refetches); the latest
    status is that of the highest request id, whatever its receive time.
    """
    return responses.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status") == 204).alias("no_content"),
        F.count_if(F.col("status") >= 400).alias("errors"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", "request_id").alias("latest_status"),
    )


def run_api_fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch outcomes per URL of the recorded responses in ``folder``."""
    return api_fetch_summary(read_api_responses(spark, folder))


def run_api_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land and parse the recorded responses in ``folder``; return the documents."""
    run = api_landing_ingest(read_api_responses(spark, folder), run_folder(spark, "api_landing"))
    return spark.read.parquet(run.parsed).select(*PARSED_COLUMNS)


def parsed_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the recorded responses of ``folder``, landed and parsed."""
    run = api_landing_ingest(read_api_responses(spark, folder), run_folder(spark, "api_landing"))
    return spark.read.parquet(run.parsed)


def run_customer_profile_upsert(spark: SparkSession, folder: str, table: str = PROFILE_TABLE) -> DataFrame:
    """Store the base documents, merge the API updates into them, return the table."""
    staging = run_folder(spark, "customer_profile_upsert")
    db = table.split(".")[0]
    ensure_database(spark, db, warehouse_location(spark, db))
    create_profile_table(spark, table, read_customers(spark, folder), f"{staging}/table")
    merge_profiles_into_table(spark, table, parsed_updates(spark, folder), staging)
    return spark.table(quote(table)).select(*PROFILE_COLUMNS)


def run_customer_360_refresh(spark: SparkSession, folder: str, table: str = CUSTOMER_360_REFRESH_TABLE) -> DataFrame:
    """Publish customer-360, then refresh it with the API updates."""
    staging = run_folder(spark, "customer_360_refresh")
    db = table.split(".")[0]
    customers = read_customers(spark, folder)
    engagement = read_engagement(spark, folder)
    customer_360(spark, customers, engagement, table=table, staging=f"{staging}/initial",
                 database_location=warehouse_location(spark, db), buckets=REGION_BUCKETS)
    profiles = parquet_stage(
        upsert_profiles(customers, parsed_updates(spark, folder)), f"{staging}/profiles"
    )
    return refresh_customer_360(spark, table, profiles, engagement, staging).drop("bucket")


def run_publish_declared_curated(spark: SparkSession, folder: str, table: str = DECLARED_TABLE) -> DataFrame:
    """Declare the curated table (if absent) and load the curated rows into it by name."""
    staging = run_folder(spark, "publish_declared_curated")
    db = table.split(".")[0]
    ensure_database(spark, db, warehouse_location(spark, db))
    curated = parquet_stage(
        curate_customers(flatten_transactions(read_customers(spark, folder)),
                         engagement_rollup(read_engagement(spark, folder))),
        f"{staging}/curated",
    )
    return publish_declared(curated.select(*CURATED_COLUMNS, "region"), table, schemas.CURATED_TABLE_COLUMNS, "region")


def run_fetch_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every distinct URL of the recorded responses on executors (10 s timeout)."""
    urls = read_api_responses(spark, folder).select("url").distinct()
    landed = parquet_stage(fetch_urls(urls), f"{run_folder(spark, 'fetch_api_pages')}/fetched")
    return landed


# DuckDB statement of the parsed documents over a view named api_responses.

_DOC_STRUCTURE = (
    '{"customer_id": "VARCHAR", "name": "VARCHAR", "region": "VARCHAR", "signup_date": "VARCHAR", '
    '"contact": {"email": "VARCHAR", "phone": "VARCHAR", '
    '"address": {"city": "VARCHAR", "state": "VARCHAR", "country": "VARCHAR", "zip": "VARCHAR"}}, '
    '"transactions": [{"txn_id": "VARCHAR", "amount": "DOUBLE", "currency": "VARCHAR", "category": "VARCHAR", '
    '"timestamp": "VARCHAR", "status": "VARCHAR"}], '
    '"preferences": {"newsletter": "BOOLEAN", "channels": ["VARCHAR"]}}'
)

PARSED_DOCUMENTS_SQL = f"""
WITH ok AS (
  SELECT request_id, fetched_at, body::JSON AS j FROM api_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
),
arr AS (
  SELECT request_id, fetched_at,
         CASE WHEN json_type(j) = 'ARRAY' THEN from_json(j, '["JSON"]') ELSE [j] END AS docs
  FROM ok WHERE json_type(j) IN ('ARRAY', 'OBJECT')
),
one AS (
  SELECT request_id, fetched_at, (i - 1)::INTEGER AS doc_index, from_json(docs[i], '{_DOC_STRUCTURE}') AS d
  FROM arr, range(1, len(docs) + 1) t(i)
)
SELECT request_id, timezone('UTC', fetched_at) AS fetched_at, doc_index, d.customer_id, d.name, d.region,
       d.signup_date, d.contact, d.transactions, d.preferences
FROM one
"""

API_FETCH_SUMMARY_SQL = """
SELECT url, count(*) AS fetches,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 204) AS no_content,
       count(*) FILTER (WHERE status >= 400) AS errors,
       timezone('UTC', min(fetched_at)) AS first_fetched_at, timezone('UTC', max(fetched_at)) AS last_fetched_at,
       arg_max(status, request_id) AS latest_status
FROM api_responses GROUP BY url
"""


# DuckDB statement of the merged profiles whose content is fully determined:
# ids with an update (the latest one) and ids whose base documents are all
# the same version. Other ids may take any of their base versions.

DETERMINED_PROFILES_SQL = f"""
WITH u AS ({PARSED_DOCUMENTS_SQL}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY fetched_at DESC, request_id DESC, doc_index DESC)
      AS rn FROM u WHERE customer_id IS NOT NULL) WHERE rn = 1
),
base AS (
  SELECT customer_id, any_value(name) AS name, any_value(region) AS region, any_value(signup_date) AS signup_date,
         any_value(contact) AS contact, any_value(transactions) AS transactions,
         any_value(preferences) AS preferences
  FROM customer_records WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING count(DISTINCT (name, region, signup_date, contact, transactions, preferences)) = 1
)
SELECT customer_id, 'api' AS source, request_id, doc_index, name, region, signup_date, contact, transactions,
       preferences FROM latest
UNION ALL
SELECT customer_id, 'base', NULL::BIGINT, NULL::INTEGER, name, region, signup_date, contact, transactions,
       preferences FROM base WHERE customer_id NOT IN (SELECT customer_id FROM latest)
"""


# DuckDB statement of the refreshed customer-360 rows without their load
# times: customers without an update keep the rows built from all their base
# documents, updated customers get rows built from their latest update only.

_REFRESH_DOCS = f"""
refresh_docs AS (
  SELECT customer_id, name, region, signup_date, contact, transactions, preferences FROM customer_records
  WHERE customer_id NOT IN (SELECT customer_id FROM ({PARSED_DOCUMENTS_SQL}) WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT customer_id, name, region, signup_date, contact, transactions, preferences FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY fetched_at DESC, request_id DESC, doc_index DESC)
      AS rn FROM ({PARSED_DOCUMENTS_SQL}) WHERE customer_id IS NOT NULL) WHERE rn = 1
)"""


def _refreshed_rows_sql() -> str:
    from lakecurate.plans.customers import CURATED_ROWS_SQL

    body = CURATED_ROWS_SQL.strip()
    if not body.startswith("WITH "):
        raise ValueError("the curated-rows statement must start with a WITH clause")
    curated = "WITH " + _REFRESH_DOCS.strip() + ",\n" + body[len("WITH "):].replace(
        "FROM customer_records c", "FROM refresh_docs c"
    )
    return f"""
SELECT customer_id, name, signup_date, email, city, country, txn_id, txn_amount, txn_currency, txn_category,
       txn_status, txn_timestamp, newsletter_opt_in, loyalty_tier, loyalty_points, total_sessions,
       total_engagement_sec, avg_pages_per_session, engagement_score, is_high_value,
       nullif(region, '') AS region
FROM ({curated})
"""


REFRESHED_ROWS_WITHOUT_LOAD_TIME_SQL = _refreshed_rows_sql()
