"""Identity clusters: customer ids that share a contact email or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.operators.graph import connected_components
from lakecurate.plans.customers import read_customers
from lakecurate.session import work_root


def contact_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) for every usable contact value of every document.

    Emails are trimmed and lower-cased and must be non-empty; phones are
    compared exactly. The two kinds are tagged so they never match each other.
    """
    docs = customers.where(F.col("customer_id").isNotNull())
    email = F.lower(F.trim(F.col("contact.email")))
    emails = docs.select("customer_id", F.concat(F.lit("e:"), email).alias("key")).where(
        email.isNotNull() & (email != F.lit(""))
    )
    phones = docs.select("customer_id", F.concat(F.lit("p:"), F.col("contact.phone")).alias("key")).where(
        F.col("contact.phone").isNotNull()
    )
    return emails.unionByName(phones)


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per customer id with its cluster (smallest id) and cluster size."""
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id")
    cc = connected_components(contact_keys(customers), entity="customer_id", key="key", entities=ids)
    return cc.select(
        F.col("entity").alias("customer_id"), F.col("component").alias("cluster_id"),
        F.col("size").cast("bigint").alias("cluster_size"),
    )


def run_customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return customer_identity_clusters(read_customers(spark, folder))


# DuckDB statement of the clusters over a view named customer_records: the
# closure of the shared-contact relation, computed recursively.

CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE keys AS (
  SELECT customer_id, 'e:' || lower(trim(contact.email)) AS k FROM customer_records
  WHERE customer_id IS NOT NULL AND contact.email IS NOT NULL AND lower(trim(contact.email)) <> ''
  UNION
  SELECT customer_id, 'p:' || contact.phone FROM customer_records
  WHERE customer_id IS NOT NULL AND contact.phone IS NOT NULL
),
edges AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM keys a JOIN keys b USING (k)),
ids AS (SELECT DISTINCT customer_id FROM customer_records WHERE customer_id IS NOT NULL),
reach(id, other) AS (
  SELECT customer_id, customer_id FROM ids
  UNION
  SELECT r.id, e.dst FROM reach r JOIN edges e ON r.other = e.src
)
SELECT id AS customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reach GROUP BY id
"""
