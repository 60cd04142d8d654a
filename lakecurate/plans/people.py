"""People and what led them to buy: profiles over shared contacts, and session attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions.columns import exact_sum_2dp, parse_date
from lakecurate.operators.asof import latest_earlier_match
from lakecurate.plans.customers import (
    CURATED_ROWS_SQL,
    curated_from_sources,
    read_customers,
    read_engagement,
    run_curate_customers,
)
from lakecurate.plans.identity import CUSTOMER_IDENTITY_CLUSTERS_SQL, customer_identity_clusters
from lakecurate.session import run_folder, work_root
from lakecurate.sinks.files import parquet_stage


def sessions_of(engagement: DataFrame) -> DataFrame:
    """(customer_id, session_id, day, seconds, device_type) of every session with both ids."""
    s = engagement.where("customer_id is not null").select("customer_id", F.explode("sessions").alias("s"))
    return s.where("s.session_id is not null").select(
        "customer_id",
        "s.session_id",
        parse_date("s.date").alias("day"),
        F.col("s.duration_sec").alias("seconds"),
        F.col("s.device.type").alias("device_type"),
    )


def person_360(customers: DataFrame, engagement: DataFrame) -> DataFrame:
    """One row per person: customer ids that share an email or phone, with spending and engagement.

    A session counts once per person however often and under however many of
    the person's ids it was sent; its longest duration and latest day are taken.
    """
    person = customer_identity_clusters(customers).select("customer_id", F.col("cluster_id").alias("person_id"))
    of_person = lambda df: df.join(person, "customer_id")
    ids = person.groupBy("person_id").agg(F.count("customer_id").alias("customer_ids"))
    email = F.lower(F.trim("contact.email"))
    contacts = of_person(customers.select("customer_id", email.alias("email")).where("email <> ''"))
    contacts = contacts.groupBy("person_id").agg(F.sort_array(F.collect_set("email")).alias("emails"))
    spending = of_person(curated_from_sources(customers, engagement)).groupBy("person_id").agg(
        F.count("txn_id").alias("transactions"),
        F.count_if("is_high_value").alias("high_value"),
        exact_sum_2dp("txn_amount").alias("total_amount"),
    )
    once = of_person(sessions_of(engagement)).groupBy("person_id", "session_id").agg(
        F.max("seconds").alias("seconds"), F.max("day").alias("day")
    )
    engaged = once.groupBy("person_id").agg(
        F.count("session_id").alias("sessions"), F.sum("seconds").alias("engagement_sec"), F.max("day").alias("last_session")
    )
    joined = ids.join(contacts, "person_id", "left").join(spending, "person_id", "left").join(engaged, "person_id", "left")
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return joined.select(
        "person_id",
        "customer_ids",
        F.coalesce("emails", F.array().cast("array<string>")).alias("emails"),
        zero("transactions"),
        zero("high_value"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        zero("sessions"),
        zero("engagement_sec"),
        "last_session",
    )


def last_touch_attribution(curated: DataFrame, engagement: DataFrame) -> DataFrame:
    """Each transaction with the customer's latest session on or before its day.

    On one day the greatest session id wins. Transactions without a date or an
    earlier session keep their row.
    """
    made: Column = parse_date(F.left("txn_timestamp", F.lit(10)))
    bought = curated.where("txn_id is not null").select("customer_id", "txn_id", "txn_amount", made.alias("day"))
    seen = sessions_of(engagement).where("day is not null").groupBy("customer_id", "day", "session_id").agg(
        F.min("device_type").alias("device_type")
    )
    matched = latest_earlier_match(
        bought,
        seen.withColumn("session_date", F.col("day")),
        keys=["customer_id"],
        time_col="day",
        tiebreak="session_id",
        carry=["session_id", "session_date", "device_type"],
    )
    return matched.select(
        "customer_id",
        "txn_id",
        "txn_amount",
        F.col("match_session_id").alias("session_id"),
        F.col("match_session_date").alias("session_date"),
        F.col("match_device_type").alias("device_type"),
        F.date_diff("day", "match_session_date").alias("days_before"),
    )


def run_person_360(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return person_360(read_customers(spark, folder), read_engagement(spark, folder))


def run_last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["customer_id", "txn_id", "txn_amount", "txn_timestamp"]
    curated = parquet_stage(run_curate_customers(spark, folder).select(*columns), f"{run_folder(spark, 'last_touch')}/curated")
    return last_touch_attribution(curated, read_engagement(spark, folder))


# DuckDB statements over views named like the raw tables.

_SESSIONS = """
SELECT customer_id, s.session_id AS session_id, s.duration_sec AS seconds, s.device.type AS device_type,
       CASE WHEN regexp_full_match(s.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s.date AS DATE) END AS day
FROM (SELECT customer_id, unnest(sessions) AS s FROM engagement_records)
WHERE customer_id IS NOT NULL AND s.session_id IS NOT NULL
"""

PERSON_360_SQL = f"""
WITH person AS (SELECT customer_id, cluster_id AS person_id FROM ({CUSTOMER_IDENTITY_CLUSTERS_SQL})),
ids AS (SELECT person_id, count(*) AS customer_ids FROM person GROUP BY 1),
contacts AS (
  SELECT person_id, list_sort(list(DISTINCT lower(trim(contact.email)))) AS emails
  FROM customer_records JOIN person USING (customer_id) WHERE trim(contact.email) <> '' GROUP BY 1
),
spending AS (
  SELECT person_id, count(txn_id) AS transactions, count(*) FILTER (WHERE is_high_value) AS high_value,
         round(sum(CAST(txn_amount AS DECIMAL(28, 8))), 2)::DOUBLE AS total_amount
  FROM ({CURATED_ROWS_SQL}) JOIN person USING (customer_id) GROUP BY 1
),
once AS (
  SELECT person_id, session_id, max(seconds) AS seconds, max(day) AS day
  FROM ({_SESSIONS}) JOIN person USING (customer_id) GROUP BY 1, 2
),
engaged AS (
  SELECT person_id, count(*) AS sessions, coalesce(sum(seconds), 0)::BIGINT AS engagement_sec, max(day) AS last_session
  FROM once GROUP BY 1
)
SELECT person_id, customer_ids, coalesce(emails, []) AS emails, coalesce(transactions, 0), coalesce(high_value, 0),
       coalesce(total_amount, 0), coalesce(sessions, 0), coalesce(engagement_sec, 0), last_session
FROM ids LEFT JOIN contacts USING (person_id) LEFT JOIN spending USING (person_id) LEFT JOIN engaged USING (person_id)
"""

LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH bought AS (
  SELECT customer_id, txn_id, txn_amount,
         CASE WHEN regexp_full_match(txn_timestamp[:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(txn_timestamp[:10] AS DATE) END AS txn_day
  FROM ({CURATED_ROWS_SQL}) WHERE txn_id IS NOT NULL
)
SELECT b.customer_id, txn_id, txn_amount, session_id, day, device_type, txn_day - day AS days_before
FROM bought b LEFT JOIN ({_SESSIONS}) s ON b.customer_id = s.customer_id AND s.day <= b.txn_day
QUALIFY row_number() OVER (
  PARTITION BY b.customer_id, txn_id ORDER BY day DESC NULLS LAST, session_id DESC, device_type ASC NULLS LAST) = 1
"""
