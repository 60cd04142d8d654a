"""Customer-360 job: nested customer documents and engagement records in,
one curated row per customer transaction out, published partitioned by region.

Steps: flatten documents to transaction grain; roll engagement up to customer
and loyalty state; left-join; fill defaults; drop rows without a customer id;
keep one row per (customer_id, txn_id); score, flag and stamp; stage; publish.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.functions.columns import engagement_score, hash_bucket, load_stamp, threshold_flag
from lakecurate.operators.cleanse import dedup_by_key, fill_defaults, require_not_null
from lakecurate.operators.nested import project_paths, unnest_outer
from lakecurate.operators.relational import enrich_left, filter_serving
from lakecurate.session import observed, run_concurrently, run_folder, run_timestamp, warehouse_location
from lakecurate.sinks.files import ensure_database, parquet_stage, publish_partitioned
from lakecurate.sinks.partitions import set_properties
from lakecurate.sources.files import CORRUPT_COLUMN, json_scan, quote, read_table

HIGH_VALUE_THRESHOLD = 5000.0

FLAT_PATHS = {
    "customer_id": "customer_id",
    "name": "name",
    "region": "region",
    "signup_date": "signup_date",
    "email": "contact.email",
    "city": "contact.address.city",
    "country": "contact.address.country",
    "txn_id": "txn.txn_id",
    "txn_amount": "txn.amount",
    "txn_currency": "txn.currency",
    "txn_category": "txn.category",
    "txn_status": "txn.status",
    "txn_timestamp": "txn.timestamp",
    "newsletter_opt_in": "preferences.newsletter",
}

ROLLUP_COLUMNS = [
    "loyalty_tier",
    "loyalty_points",
    "total_sessions",
    "total_engagement_sec",
    "avg_pages_per_session",
]

CURATED_COLUMNS = list(FLAT_PATHS) + ROLLUP_COLUMNS + [
    "engagement_score",
    "is_high_value",
    "load_timestamp",
]

# Defaults applied after the join; loyalty points and mean pages stay NULL, so
# a customer without engagement gets a NULL score rather than 0.
CURATE_DEFAULTS = {
    "loyalty_tier": "unrated",
    "total_sessions": 0,
    "total_engagement_sec": 0,
    "txn_status": "unknown",
    "txn_amount": 0.0,
}

SHORTLIST_COLUMNS = [
    "customer_id",
    "name",
    "region",
    "loyalty_tier",
    "txn_amount",
    "engagement_score",
    "is_high_value",
]


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer documents with the declared nested schema."""
    return read_table(spark, folder, "customer_records", schemas.CUSTOMER_DOCUMENT)


def read_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement records with the declared nested schema."""
    return read_table(spark, folder, "engagement_records", schemas.ENGAGEMENT_RECORD)


def flatten_transactions(customers: DataFrame) -> DataFrame:
    """Customer documents to 14 flat columns, one row per transaction.

    A document without transactions keeps one row with NULL transaction
    columns. Phone, state, zip and channels are dropped; values are unchanged.
    """
    return project_paths(unnest_outer(customers, "transactions", "txn"), FLAT_PATHS)


def engagement_rollup(engagement: DataFrame, missing_pages: int | None = None) -> DataFrame:
    """One row per (customer_id, loyalty tier, loyalty points) as stored.

    Sessions are summarised inside each record with higher-order functions
    before the grouping shuffle, so no session-grain rows are materialised and
    the grouping combines partial sums map-side. Per group: sessions with an
    id, total seconds (NULL when none is known) and the mean number of pages
    over sessions whose page list is present. ``missing_pages`` counts a
    missing page list (or an empty session array) as that many pages instead
    of skipping it.
    """
    sessions = F.col("sessions")

    def pages_of(x):
        n = F.array_size(x["pages_viewed"])
        return n if missing_pages is None else F.coalesce(n, F.lit(missing_pages))

    with_ids = F.coalesce(F.array_size(F.filter(sessions, lambda x: x["session_id"].isNotNull())), F.lit(0))
    seconds = F.aggregate(
        sessions,
        F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x["duration_sec"].isNull(), acc).otherwise(
            F.coalesce(acc, F.lit(0).cast("bigint")) + x["duration_sec"]
        ),
    )
    page_lists = F.aggregate(
        sessions, F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.when(pages_of(x).isNull(), 0).otherwise(1),
    )
    page_total = F.aggregate(
        sessions, F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(pages_of(x), F.lit(0)).cast("bigint"),
    )
    if missing_pages is not None:
        # An empty or NULL session array is one row with no page list.
        empty = F.coalesce(F.array_size(sessions), F.lit(0)) == 0
        page_lists = F.when(empty, F.lit(1).cast("bigint")).otherwise(page_lists)
        page_total = F.when(empty, F.lit(missing_pages).cast("bigint")).otherwise(page_total)

    per_record = engagement.select(
        F.col("customer_id"),
        F.col("loyalty.tier").alias("loyalty_tier"),
        F.col("loyalty.points").alias("loyalty_points"),
        with_ids.cast("bigint").alias("n_sessions"),
        seconds.alias("seconds"),
        page_lists.alias("page_lists"),
        page_total.alias("page_total"),
    )
    return per_record.groupBy("customer_id", "loyalty_tier", "loyalty_points").agg(
        F.sum("n_sessions").cast("bigint").alias("total_sessions"),
        F.sum("seconds").cast("bigint").alias("total_engagement_sec"),
        F.try_divide(F.sum("page_total").cast("double"), F.sum("page_lists").cast("double")).alias(
            "avg_pages_per_session"
        ),
    )


def curate_customers(
    flat: DataFrame,
    rollup: DataFrame,
    run_ts: datetime | None = None,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Join, fill, drop NULL ids, deduplicate, then score, flag and stamp.

    The survivor of each (customer_id, txn_id) is the latest transaction
    timestamp, then the highest loyalty points (NULLs last in both), then the
    remaining columns ascending, so reruns pick the same row.
    """
    run_ts = run_ts or run_timestamp()
    left = require_not_null(flat, ["customer_id"])
    right = require_not_null(rollup, ["customer_id"])
    joined = enrich_left(left, right, ["customer_id"])
    filled = fill_defaults(joined, CURATE_DEFAULTS)
    deduped = dedup_by_key(
        filled,
        ["customer_id", "txn_id"],
        order=[F.col("txn_timestamp").desc_nulls_last(), F.col("loyalty_points").desc_nulls_last()],
    )
    return deduped.select(
        *list(FLAT_PATHS),
        *ROLLUP_COLUMNS,
        engagement_score("total_engagement_sec", "avg_pages_per_session").alias("engagement_score"),
        threshold_flag("txn_amount", threshold).alias("is_high_value"),
        load_stamp(run_ts).alias("load_timestamp"),
    )


def curated_from_sources(
    customers: DataFrame,
    engagement: DataFrame,
    run_ts: datetime | None = None,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """The curated rows straight from the two raw sources."""
    return curate_customers(flatten_transactions(customers), engagement_rollup(engagement), run_ts, threshold)


def high_value_shortlist(curated: DataFrame, min_score: float = 20.0) -> DataFrame:
    """Curated rows that are high value or score above ``min_score``, best score first.

    A NULL score alone never qualifies. Rows stay at transaction grain.
    """
    return (
        filter_serving(curated, "is_high_value", "engagement_score", min_score)
        .select(*SHORTLIST_COLUMNS, "txn_id")
        .orderBy(
            F.col("engagement_score").desc_nulls_last(),
            F.col("customer_id").asc_nulls_first(),
            F.col("txn_id").asc_nulls_first(),
        )
        .select(*SHORTLIST_COLUMNS)
    )


def region_last(df: DataFrame) -> DataFrame:
    """Move ``region`` to the end, the layout of the published table."""
    return df.select(*[c for c in df.columns if c != "region"], "region")


def _all_null(df: DataFrame):
    cond = None
    for c in df.columns:
        term = F.col(c).isNull()
        cond = term if cond is None else cond & term
    return cond


def _counted(df: DataFrame, obs: Observation) -> DataFrame:
    """Count records and malformed records while they flow; drop the malformed.

    A JSON scan with a declared schema marks a malformed line in its corrupt
    record column; other sources count records that are entirely NULL.
    """
    if CORRUPT_COLUMN in df.columns:
        bad = F.col(CORRUPT_COLUMN).isNotNull()
        return (
            df.observe(obs, F.count(F.lit(1)).alias("records"), F.count_if(bad).alias("malformed"))
            .where(~bad)
            .drop(CORRUPT_COLUMN)
        )
    return df.observe(obs, F.count(F.lit(1)).alias("records"), F.count_if(_all_null(df)).alias("malformed"))


def read_customers_json(spark: SparkSession, path: str) -> DataFrame:
    """Customer documents landed as line-delimited JSON, with the declared schema."""
    return json_scan(spark, path, schemas.CUSTOMER_DOCUMENT)


def read_engagement_json(spark: SparkSession, path: str) -> DataFrame:
    """Engagement records landed as line-delimited JSON, with the declared schema."""
    return json_scan(spark, path, schemas.ENGAGEMENT_RECORD)


@dataclass
class Customer360Run:
    """What one run of the customer-360 job produced."""

    table: str
    staging: str
    run_ts: datetime
    counts: dict = field(default_factory=dict)


def customer_360(
    spark: SparkSession,
    customers: DataFrame,
    engagement: DataFrame,
    table: str,
    staging: str,
    run_ts: datetime | None = None,
    threshold: float = HIGH_VALUE_THRESHOLD,
    database_location: str | None = None,
    buckets: int | None = None,
) -> Customer360Run:
    """Run the job: stage both intermediates and the curated rows, then publish.

    The two intermediates are staged by concurrent jobs. Each stage is written
    once as Parquet and read back, so the curated rows
    are computed once and the staged result and the table share one
    ``load_timestamp``. Malformed records (lines a JSON scan could not parse,
    or records that are entirely NULL) are counted while staging, without an
    extra pass, and left out. The table is replaced, so reruns leave the same
    rows. With ``buckets`` each region is also cut by a hash of the customer id
    (column ``bucket``), so that a later refresh rewrites less.
    """
    run_ts = run_ts or run_timestamp()
    obs_c = Observation("customers")
    obs_e = Observation("engagement")
    customers_o = _counted(customers, obs_c)
    engagement_o = _counted(engagement, obs_e)
    flat, rollup = run_concurrently(
        lambda: parquet_stage(flatten_transactions(customers_o), f"{staging}/flat_transactions"),
        lambda: parquet_stage(engagement_rollup(engagement_o), f"{staging}/engagement_rollup"),
    )
    curated = parquet_stage(curate_customers(flat, rollup, run_ts, threshold), f"{staging}/curated")
    if "." in table:
        ensure_database(spark, table.split(".")[0], database_location)
    if buckets:
        bucketed = curated.withColumn("bucket", hash_bucket("customer_id", buckets))
        publish_partitioned(region_last(bucketed), table, ["bucket", "region"])
        set_properties(spark, table, {"lakecurate.buckets": str(buckets)})
    else:
        publish_partitioned(region_last(curated), table, "region")
    counts = {
        "customer_records": observed(obs_c).get("records", 0),
        "customer_records_malformed": observed(obs_c).get("malformed", 0),
        "engagement_records": observed(obs_e).get("records", 0),
        "engagement_records_malformed": observed(obs_e).get("malformed", 0),
    }
    return Customer360Run(table=table, staging=staging, run_ts=run_ts, counts=counts)


CUSTOMER_360_TABLE = "customer360.curated_customers"


def run_flatten_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Flat transactions of the customer documents in ``folder``."""
    return flatten_transactions(read_customers(spark, folder))


def run_engagement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement rollup of the engagement records in ``folder``."""
    return engagement_rollup(read_engagement(spark, folder))


def run_curate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Curated customer rows of the raw tables in ``folder``."""
    return curated_from_sources(read_customers(spark, folder), read_engagement(spark, folder))


def run_high_value_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """The serving shortlist over the curated rows of ``folder``."""
    return high_value_shortlist(run_curate_customers(spark, folder))


def run_customer_360(spark: SparkSession, folder: str, table: str = CUSTOMER_360_TABLE) -> DataFrame:
    """Run the whole job on ``folder`` and return the published table."""
    db = table.split(".")[0]
    result = customer_360(
        spark,
        read_customers(spark, folder),
        read_engagement(spark, folder),
        table=table,
        staging=run_folder(spark, "customer_360"),
        database_location=warehouse_location(spark, db),
    )
    return spark.table(quote(result.table))


# DuckDB statements of what the customer-360 queries return, over views named
# like the raw tables. Rounding goes through the shortest decimal text, as
# Spark's does.

FLAT_TRANSACTIONS_SQL = """
SELECT c.customer_id, c.name, c.region, c.signup_date,
       c.contact.email AS email, c.contact.address.city AS city, c.contact.address.country AS country,
       x.t.txn_id AS txn_id, x.t.amount AS txn_amount, x.t.currency AS txn_currency,
       x.t.category AS txn_category, x.t.status AS txn_status, x.t.timestamp AS txn_timestamp,
       c.preferences.newsletter AS newsletter_opt_in
FROM customer_records c
LEFT JOIN LATERAL (SELECT unnest(c.transactions) AS t) x ON true
"""

ENGAGEMENT_ROLLUP_SQL = """
SELECT e.customer_id, e.loyalty.tier AS loyalty_tier, e.loyalty.points AS loyalty_points,
       count(x.s.session_id)::BIGINT AS total_sessions,
       sum(x.s.duration_sec)::BIGINT AS total_engagement_sec,
       avg(len(x.s.pages_viewed))::DOUBLE AS avg_pages_per_session
FROM engagement_records e
LEFT JOIN LATERAL (SELECT unnest(e.sessions) AS s) x ON true
GROUP BY ALL
"""

CURATED_ROWS_SQL = f"""
WITH flat AS ({FLAT_TRANSACTIONS_SQL}),
rollup AS ({ENGAGEMENT_ROLLUP_SQL}),
joined AS (
  SELECT f.customer_id, f.name, f.region, f.signup_date, f.email, f.city, f.country, f.txn_id,
         coalesce(f.txn_amount, 0.0) AS txn_amount, f.txn_currency, f.txn_category,
         coalesce(f.txn_status, 'unknown') AS txn_status, f.txn_timestamp, f.newsletter_opt_in,
         coalesce(r.loyalty_tier, 'unrated') AS loyalty_tier, r.loyalty_points,
         coalesce(r.total_sessions, 0)::BIGINT AS total_sessions,
         coalesce(r.total_engagement_sec, 0)::BIGINT AS total_engagement_sec,
         r.avg_pages_per_session
  FROM flat f LEFT JOIN rollup r ON f.customer_id = r.customer_id
  WHERE f.customer_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id, txn_id
    ORDER BY txn_timestamp DESC NULLS LAST, loyalty_points DESC NULLS LAST,
      name ASC NULLS FIRST, region ASC NULLS FIRST, signup_date ASC NULLS FIRST, email ASC NULLS FIRST,
      city ASC NULLS FIRST, country ASC NULLS FIRST, txn_amount ASC NULLS FIRST,
      txn_currency ASC NULLS FIRST, txn_category ASC NULLS FIRST, txn_status ASC NULLS FIRST,
      txn_timestamp ASC NULLS FIRST, newsletter_opt_in ASC NULLS FIRST, loyalty_tier ASC NULLS FIRST,
      loyalty_points ASC NULLS FIRST, total_sessions ASC NULLS FIRST,
      total_engagement_sec ASC NULLS FIRST, avg_pages_per_session ASC NULLS FIRST) AS rn
  FROM joined
)
SELECT * EXCLUDE (rn),
  round(CAST(CAST((total_engagement_sec / 60) * (avg_pages_per_session + 1) AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE
    AS engagement_score,
  coalesce(txn_amount > 5000, false) AS is_high_value
FROM ranked WHERE rn = 1
"""

HIGH_VALUE_SHORTLIST_SQL = f"""
SELECT customer_id, name, region, loyalty_tier, txn_amount, engagement_score, is_high_value
FROM ({CURATED_ROWS_SQL}) c
WHERE is_high_value OR engagement_score > 20
ORDER BY engagement_score DESC NULLS LAST, customer_id, txn_id
"""
