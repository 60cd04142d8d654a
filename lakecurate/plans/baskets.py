"""Market-basket reports over purchase invoices of clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions.columns import starts_with_c
from lakecurate.operators.itemsets import frequent_itemsets, top_pairs
from lakecurate.plans.retail import run_clean_retail
from lakecurate.session import work_root


def purchase_baskets(clean: DataFrame) -> DataFrame:
    """(invoice, product) for every product bought in a purchase invoice."""
    return (
        clean.where((F.col("quantity") > 0) & ~starts_with_c("invoice_id"))
        .select(F.col("invoice_id").alias("basket"), F.col("product_id").alias("item"))
        .distinct()
    )


def frequent_product_sets(clean: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Product sets bought together in at least ``min_support`` of purchase invoices."""
    return frequent_itemsets(purchase_baskets(clean), min_support).withColumnRenamed("baskets", "invoices")


def basket_pairs(clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` product pairs bought together in the most purchase invoices."""
    return top_pairs(purchase_baskets(clean), k).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("invoices")
    )


def run_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return frequent_product_sets(run_clean_retail(spark, folder))


def run_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return basket_pairs(run_clean_retail(spark, folder))


# DuckDB statement of the top pairs, over a view named retail_lines.

from lakecurate.plans.retail import CLEAN_LINES_SQL

BASKET_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT invoice_id, product_id FROM ({CLEAN_LINES_SQL})
           WHERE quantity > 0 AND NOT starts_with(invoice_id, 'C'))
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS invoices
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.product_id < y.product_id
GROUP BY 1, 2 ORDER BY invoices DESC, product_a, product_b LIMIT 100
"""
