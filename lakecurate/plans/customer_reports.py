"""Reports over customer documents, engagement records and curated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.functions.columns import exact_sum_2dp, parse_date, safe_ratio
from lakecurate.operators.relational import top_k
from lakecurate.plans.customers import (
    engagement_rollup,
    read_customers,
    read_engagement,
    run_curate_customers,
)

# Session durations above this many seconds are implausible (longer than a day).
DAY_SECONDS = 86400

# Contact checks, in report order.
CONTACT_CONDITIONS = [
    "null_contact",
    "null_email",
    "malformed_email",
    "uppercase_email",
    "shared_email",
    "null_phone",
    "null_address",
    "empty_state",
]

# An address with exactly one '@', non-empty parts, and a '.' inside the domain.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"


def _sessions(engagement: DataFrame) -> DataFrame:
    """Every non-NULL sessions element with its record's customer id and loyalty."""
    return engagement.select("customer_id", "loyalty", F.explode("sessions").alias("s")).where(
        F.col("s").isNotNull()
    )


def region_value_summary(curated: DataFrame) -> DataFrame:
    """Customers, transactions, high-value rows, amount and mean score per region."""
    return curated.groupBy("region").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count("txn_id").alias("transactions"),
        F.count_if(F.col("is_high_value")).alias("high_value"),
        exact_sum_2dp("txn_amount").alias("total_amount"),
        F.avg("engagement_score").alias("avg_engagement_score"),
    )


def currency_status_totals(curated: DataFrame) -> DataFrame:
    """Transactions, amount and high-value rows per currency and status."""
    return curated.where(F.col("txn_id").isNotNull()).groupBy("txn_currency", "txn_status").agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum_2dp("txn_amount").alias("amount"),
        F.count_if(F.col("is_high_value")).alias("high_value"),
    )


def category_region_revenue(curated: DataFrame) -> DataFrame:
    """Completed transaction amounts per region, category and currency (never mixed)."""
    done = curated.where(F.lower(F.trim(F.col("txn_status"))) == F.lit("completed"))
    return done.groupBy("region", "txn_category", "txn_currency").agg(
        F.count(F.lit(1)).alias("transactions"), exact_sum_2dp("txn_amount").alias("amount")
    )


def signup_cohort_spend(curated: DataFrame) -> DataFrame:
    """Customers, transactions and amount per signup month (NULL for bad dates)."""
    month = F.trunc(parse_date("signup_date"), "month")
    return curated.groupBy(month.alias("signup_month")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count("txn_id").alias("transactions"),
        exact_sum_2dp("txn_amount").alias("amount"),
    )


def loyalty_tier_summary(rollup: DataFrame) -> DataFrame:
    """Engagement rollup totals per loyalty tier as stored."""
    return rollup.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).alias("states"),
        F.countDistinct("customer_id").alias("customers"),
        F.avg("loyalty_points").alias("avg_points"),
        F.sum("total_sessions").cast("bigint").alias("sessions"),
        F.coalesce(F.sum("total_engagement_sec"), F.lit(0)).cast("bigint").alias("seconds"),
    )


def loyalty_state_conflicts(engagement: DataFrame) -> DataFrame:
    """Customers whose records carry two or more loyalty states."""
    per = engagement.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct(F.struct(F.col("loyalty.tier").alias("t"), F.col("loyalty.points").alias("p"))).alias(
            "states"
        ),
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("loyalty.tier")).alias("tiers"),
    )
    return per.where(F.col("states") >= 2)


def orphan_engagement(engagement: DataFrame, customers: DataFrame) -> DataFrame:
    """Engagement ids with no customer document: records, sessions and seconds."""
    seconds = F.aggregate(
        F.col("sessions"), F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x["duration_sec"], F.lit(0).cast("bigint")),
    )
    per = engagement.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.array_size("sessions"), F.lit(0))).cast("bigint").alias("sessions"),
        F.coalesce(F.sum(seconds), F.lit(0)).cast("bigint").alias("seconds"),
    )
    # Distinct ids shrink the shuffle; the join reuses their partitioning.
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return per.join(known, "customer_id", "left_anti")


def customers_without_transactions(customers: DataFrame, engagement: DataFrame) -> DataFrame:
    """Customers none of whose documents hold a transaction."""
    per = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.max(F.coalesce(F.array_size("transactions"), F.lit(0))).alias("__most"),
    ).where(F.col("__most") == 0)
    engaged = engagement.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.lit(True).alias("__e")
    ).distinct()
    return per.join(engaged, "customer_id", "left").select(
        "customer_id", "documents", F.coalesce(F.col("__e"), F.lit(False)).alias("has_engagement")
    )


def duplicate_customer_documents(customers: DataFrame) -> DataFrame:
    """Ids delivered in several documents, with the number of distinct versions."""
    doc = F.struct(*[F.col(c) for c in customers.columns])
    per_version = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id", doc.alias("d")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_version.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("documents"), F.count(F.lit(1)).alias("versions")
    ).where(F.col("documents") >= 2)


def device_usage(engagement: DataFrame) -> DataFrame:
    """Sessions, mean duration and mean pages per device type and OS."""
    return _sessions(engagement).groupBy(
        F.col("s.device.type").alias("device_type"), F.col("s.device.os").alias("device_os")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("s.duration_sec").alias("avg_duration_sec"),
        F.avg(F.array_size("s.pages_viewed")).alias("avg_pages"),
    )


def unnest_sessions(engagement: DataFrame) -> DataFrame:
    """One row per session element (records without sessions keep one row)."""
    return engagement.select("customer_id", "loyalty", F.explode_outer("sessions").alias("s")).select(
        "customer_id",
        F.col("s.session_id").alias("session_id"),
        F.col("s.device.type").alias("device_type"),
        F.col("s.device.os").alias("device_os"),
        F.col("s.device.app_version").alias("app_version"),
        F.col("s.duration_sec").alias("duration_sec"),
        F.array_size("s.pages_viewed").alias("pages_viewed_count"),
        F.col("s.date").alias("session_date"),
        F.col("loyalty.tier").alias("loyalty_tier"),
        F.col("loyalty.points").alias("loyalty_points"),
    )


def daily_session_activity(engagement: DataFrame) -> DataFrame:
    """Sessions, distinct sessions, active customers and seconds per session date."""
    s = _sessions(engagement).withColumn("day", parse_date("s.date")).where(F.col("day").isNotNull())
    return s.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("s.session_id").alias("distinct_sessions"),
        F.countDistinct("customer_id").alias("customers"),
        F.coalesce(F.sum("s.duration_sec"), F.lit(0)).cast("bigint").alias("seconds"),
    )


def top_pages(engagement: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed page paths, ties by page ascending."""
    pages = _sessions(engagement).select(F.explode("s.pages_viewed").alias("page")).where(F.col("page").isNotNull())
    counts = pages.groupBy("page").agg(F.count(F.lit(1)).alias("views"))
    top = top_k(counts, k, F.col("views").desc(), F.col("page").asc())
    # At most k rows remain, so numbering them in one window is trivially small.
    w = Window.orderBy(F.col("views").desc(), F.col("page").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "page", "views")


def newsletter_optin_rates(customers: DataFrame) -> DataFrame:
    """Newsletter opt-in counts and rate per region over all documents."""
    n = F.col("preferences.newsletter")
    return customers.groupBy("region").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(n == F.lit(True)).alias("opted_in"),
        F.count_if(n == F.lit(False)).alias("opted_out"),
        F.count_if(n.isNull()).alias("unknown"),
    ).withColumn("optin_rate", safe_ratio("opted_in", F.col("opted_in") + F.col("opted_out")))


def contact_quality_report(customers: DataFrame) -> DataFrame:
    """Counts of contact-data problems over all documents, one row per condition."""
    email = F.col("contact.email")
    norm = F.lower(F.trim(email))
    per_email = (
        customers.where(norm.isNotNull())
        .groupBy(norm.alias("__e"))
        .agg(F.countDistinct("customer_id").alias("__ids"), F.min("customer_id").alias("__min"))
    )
    # Documents without an email skip the join, so their NULL key never piles
    # up in one shuffle partition.
    base = customers.select("customer_id", "contact", norm.alias("__e"))
    docs = base.where(F.col("__e").isNotNull()).join(per_email, "__e", "left").unionByName(
        base.where(F.col("__e").isNull()).select(
            "*", F.lit(None).cast("bigint").alias("__ids"), F.lit(None).cast("string").alias("__min")
        )
    )
    cid = F.col("customer_id")
    ids = F.coalesce(F.col("__ids"), F.lit(0))
    shared = F.when(cid.isNull(), ids >= 1).otherwise((ids >= 2) | ((ids == 1) & (F.col("__min") != cid)))
    conds = {
        "null_contact": F.col("contact").isNull(),
        "null_email": email.isNull(),
        "malformed_email": email.isNotNull() & ~email.rlike(EMAIL_PATTERN),
        "uppercase_email": email != F.lower(email),
        "shared_email": F.col("__e").isNotNull() & shared,
        "null_phone": F.col("contact.phone").isNull(),
        "null_address": F.col("contact.address").isNull(),
        "empty_state": F.col("contact.address.state") == F.lit(""),
    }
    wide = docs.agg(*[F.count_if(F.coalesce(conds[n], F.lit(False))).alias(n) for n in CONTACT_CONDITIONS])
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("condition"), F.col(n).alias("rows")) for n in CONTACT_CONDITIONS])
        ).alias("r")
    ).select("r.condition", "r.rows")


def session_anomalies(engagement: DataFrame, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """Sessions whose duration is missing, negative or longer than a day."""
    d = F.col("s.duration_sec")
    anomaly = (
        F.when(d.isNull(), F.lit("missing"))
        .when(d < 0, F.lit("negative"))
        .when(d > max_seconds, F.lit("over_a_day"))
    )
    return _sessions(engagement).select(
        "customer_id", F.col("s.session_id").alias("session_id"), d.alias("duration_sec"), anomaly.alias("anomaly")
    ).where(F.col("anomaly").isNotNull())


def approx_session_duration_quantiles(engagement: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of session duration per device type."""
    s = _sessions(engagement).where(F.col("s.duration_sec").isNotNull())
    q = F.percentile_approx("s.duration_sec", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy(F.col("s.device.type").alias("device_type")).agg(q.alias("q")).select(
        "device_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def run_region_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return region_value_summary(run_curate_customers(spark, folder))


def run_currency_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    return currency_status_totals(run_curate_customers(spark, folder))


def run_category_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return category_region_revenue(run_curate_customers(spark, folder))


def run_signup_cohort_spend(spark: SparkSession, folder: str) -> DataFrame:
    return signup_cohort_spend(run_curate_customers(spark, folder))


def run_loyalty_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty_tier_summary(engagement_rollup(read_engagement(spark, folder)))


def run_loyalty_state_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty_state_conflicts(read_engagement(spark, folder))


def run_orphan_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_engagement(read_engagement(spark, folder), read_customers(spark, folder))


def run_customers_without_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return customers_without_transactions(read_customers(spark, folder), read_engagement(spark, folder))


def run_duplicate_customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_customer_documents(read_customers(spark, folder))


def run_device_usage(spark: SparkSession, folder: str) -> DataFrame:
    return device_usage(read_engagement(spark, folder))


def run_unnest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return unnest_sessions(read_engagement(spark, folder))


def run_daily_session_activity(spark: SparkSession, folder: str) -> DataFrame:
    return daily_session_activity(read_engagement(spark, folder))


def run_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return top_pages(read_engagement(spark, folder))


def run_newsletter_optin_rates(spark: SparkSession, folder: str) -> DataFrame:
    return newsletter_optin_rates(read_customers(spark, folder))


def run_contact_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return contact_quality_report(read_customers(spark, folder))


def run_session_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return session_anomalies(read_engagement(spark, folder))


def run_approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_session_duration_quantiles(read_engagement(spark, folder))


# DuckDB statements of what the reports return, over views named like the
# raw tables.

from lakecurate.plans.customers import CURATED_ROWS_SQL, ENGAGEMENT_ROLLUP_SQL

SESSIONS_SQL = """
SELECT e.customer_id, e.loyalty, x.s AS s
FROM engagement_records e, LATERAL (SELECT unnest(e.sessions) AS s) x
WHERE x.s IS NOT NULL
"""

REGION_VALUE_SUMMARY_SQL = f"""
SELECT region, count(DISTINCT customer_id) AS customers, count(txn_id) AS transactions,
       count(*) FILTER (WHERE is_high_value) AS high_value,
       round(sum(CAST(CAST(txn_amount AS VARCHAR) AS DECIMAL(38, 12))), 2)::DOUBLE AS total_amount,
       avg(engagement_score) AS avg_engagement_score
FROM ({CURATED_ROWS_SQL}) c GROUP BY region
"""

CURRENCY_STATUS_TOTALS_SQL = f"""
SELECT txn_currency, txn_status, count(*) AS transactions,
       round(sum(CAST(CAST(txn_amount AS VARCHAR) AS DECIMAL(38, 12))), 2)::DOUBLE AS amount,
       count(*) FILTER (WHERE is_high_value) AS high_value
FROM ({CURATED_ROWS_SQL}) c WHERE txn_id IS NOT NULL GROUP BY txn_currency, txn_status
"""

CATEGORY_REGION_REVENUE_SQL = f"""
SELECT region, txn_category, txn_currency, count(*) AS transactions,
       round(sum(CAST(CAST(txn_amount AS VARCHAR) AS DECIMAL(38, 12))), 2)::DOUBLE AS amount
FROM ({CURATED_ROWS_SQL}) c WHERE lower(trim(txn_status)) = 'completed'
GROUP BY region, txn_category, txn_currency
"""

SIGNUP_COHORT_SPEND_SQL = f"""
SELECT date_trunc('month', try_strptime(signup_date, '%Y-%m-%d'))::DATE AS signup_month,
       count(DISTINCT customer_id) AS customers, count(txn_id) AS transactions,
       round(sum(CAST(CAST(txn_amount AS VARCHAR) AS DECIMAL(38, 12))), 2)::DOUBLE AS amount
FROM ({CURATED_ROWS_SQL}) c GROUP BY 1
"""

LOYALTY_TIER_SUMMARY_SQL = f"""
SELECT loyalty_tier, count(*) AS states, count(DISTINCT customer_id) AS customers,
       avg(loyalty_points)::DOUBLE AS avg_points, sum(total_sessions)::BIGINT AS sessions,
       coalesce(sum(total_engagement_sec), 0)::BIGINT AS seconds
FROM ({ENGAGEMENT_ROLLUP_SQL}) r GROUP BY loyalty_tier
"""

LOYALTY_STATE_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT (loyalty.tier, loyalty.points)) AS states, count(*) AS records,
       coalesce(list_sort(list_distinct(list(loyalty.tier) FILTER (WHERE loyalty.tier IS NOT NULL))), [])
         AS tiers
FROM (SELECT customer_id, coalesce(loyalty, {'tier': NULL, 'points': NULL, 'last_updated': NULL}) AS loyalty
      FROM engagement_records WHERE customer_id IS NOT NULL)
GROUP BY customer_id HAVING count(DISTINCT (loyalty.tier, loyalty.points)) >= 2
"""

ORPHAN_ENGAGEMENT_SQL = """
SELECT customer_id, count(*) AS records,
       sum(coalesce(len(sessions), 0))::BIGINT AS sessions,
       coalesce(sum((SELECT sum(s.duration_sec) FROM (SELECT unnest(sessions) AS s))), 0)::BIGINT AS seconds
FROM engagement_records e
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_records WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

CUSTOMERS_WITHOUT_TRANSACTIONS_SQL = """
SELECT customer_id, count(*) AS documents,
       customer_id IN (SELECT customer_id FROM engagement_records WHERE customer_id IS NOT NULL) AS has_engagement
FROM customer_records WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING max(coalesce(len(transactions), 0)) = 0
"""

DUPLICATE_CUSTOMER_DOCUMENTS_SQL = """
SELECT customer_id, count(*) AS documents,
       count(DISTINCT (name, region, signup_date, contact, transactions, preferences)) AS versions
FROM customer_records WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 2
"""

DEVICE_USAGE_SQL = f"""
SELECT s.device.type AS device_type, s.device.os AS device_os, count(*) AS sessions,
       avg(s.duration_sec)::DOUBLE AS avg_duration_sec, avg(len(s.pages_viewed))::DOUBLE AS avg_pages
FROM ({SESSIONS_SQL}) GROUP BY 1, 2
"""

UNNEST_SESSIONS_SQL = """
SELECT e.customer_id, x.s.session_id AS session_id, x.s.device.type AS device_type,
       x.s.device.os AS device_os, x.s.device.app_version AS app_version, x.s.duration_sec AS duration_sec,
       len(x.s.pages_viewed)::INTEGER AS pages_viewed_count, x.s.date AS session_date,
       e.loyalty.tier AS loyalty_tier, e.loyalty.points AS loyalty_points
FROM engagement_records e LEFT JOIN LATERAL (SELECT unnest(e.sessions) AS s) x ON true
"""

DAILY_SESSION_ACTIVITY_SQL = f"""
SELECT try_strptime(s.date, '%Y-%m-%d')::DATE AS day, count(*) AS sessions,
       count(DISTINCT s.session_id) AS distinct_sessions, count(DISTINCT customer_id) AS customers,
       coalesce(sum(s.duration_sec), 0)::BIGINT AS seconds
FROM ({SESSIONS_SQL}) WHERE try_strptime(s.date, '%Y-%m-%d') IS NOT NULL GROUP BY 1
"""

TOP_PAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY views DESC, page)::INTEGER AS rank, page, views FROM (
  SELECT p AS page, count(*) AS views
  FROM (SELECT unnest(s.pages_viewed) AS p FROM ({SESSIONS_SQL})) WHERE p IS NOT NULL GROUP BY p
) ORDER BY views DESC, page LIMIT 20
"""

NEWSLETTER_OPTIN_RATES_SQL = """
SELECT region, count(*) AS documents,
       count(*) FILTER (WHERE preferences.newsletter = true) AS opted_in,
       count(*) FILTER (WHERE preferences.newsletter = false) AS opted_out,
       count(*) FILTER (WHERE preferences.newsletter IS NULL) AS unknown,
       CASE WHEN count(*) FILTER (WHERE preferences.newsletter IS NOT NULL) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE preferences.newsletter = true))::DOUBLE
                 / (count(*) FILTER (WHERE preferences.newsletter IS NOT NULL)) END AS optin_rate
FROM customer_records GROUP BY region
"""

CONTACT_QUALITY_REPORT_SQL = """
WITH d AS (SELECT customer_id, contact, lower(trim(contact.email)) AS e FROM customer_records),
ids AS (SELECT e, count(DISTINCT customer_id) AS n, min(customer_id) AS m FROM d WHERE e IS NOT NULL GROUP BY e),
f AS (
  SELECT d.*, coalesce(ids.n, 0) AS n, ids.m FROM d LEFT JOIN ids ON d.e = ids.e
),
c AS (
  SELECT
    count(*) FILTER (WHERE contact IS NULL) AS null_contact,
    count(*) FILTER (WHERE contact.email IS NULL) AS null_email,
    count(*) FILTER (WHERE contact.email IS NOT NULL
                     AND NOT regexp_full_match(contact.email, '[^@]+@[^@]+\\.[^@]+')) AS malformed_email,
    count(*) FILTER (WHERE contact.email <> lower(contact.email)) AS uppercase_email,
    count(*) FILTER (WHERE e IS NOT NULL AND CASE WHEN customer_id IS NULL THEN n >= 1
                     ELSE n >= 2 OR (n = 1 AND m <> customer_id) END) AS shared_email,
    count(*) FILTER (WHERE contact.phone IS NULL) AS null_phone,
    count(*) FILTER (WHERE contact.address IS NULL) AS null_address,
    count(*) FILTER (WHERE contact.address.state = '') AS empty_state
  FROM f
)
UNPIVOT c ON null_contact, null_email, malformed_email, uppercase_email, shared_email, null_phone,
  null_address, empty_state INTO NAME condition VALUE rows
"""

SESSION_ANOMALIES_SQL = f"""
SELECT customer_id, s.session_id AS session_id, s.duration_sec AS duration_sec,
       CASE WHEN s.duration_sec IS NULL THEN 'missing' WHEN s.duration_sec < 0 THEN 'negative'
            ELSE 'over_a_day' END AS anomaly
FROM ({SESSIONS_SQL})
WHERE s.duration_sec IS NULL OR s.duration_sec < 0 OR s.duration_sec > 86400
"""
