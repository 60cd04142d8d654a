"""Retail job: raw invoice lines in, clean lines out, exported, staged and
published partitioned by country, with row counts at each stage.

Cleaning collapses exact repeats first, then drops lines without a quantity or
price, with a zero quantity or a negative price (returns and free items stay),
renames the columns, turns numeric customer ids into text, prices each line
and parses the invoice time.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.functions.columns import (
    cents,
    from_cents,
    line_total,
    normalize_id,
    parse_timestamp,
    starts_with_c,
)
from lakecurate.operators.relational import top_k
from lakecurate.session import observed, run_concurrently, run_folder, small_reads, warehouse_location
from lakecurate.sinks.files import csv_export, ensure_database, parquet_stage, publish_partitioned
from lakecurate.sources.csv import csv_scan_split
from lakecurate.sources.files import quote, read_table

UNKNOWN_CUSTOMER = "UNKNOWN"

CLEAN_COLUMNS = [
    "invoice_id",
    "product_id",
    "product_name",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "total_amount",
]

#: Raw lines that one task compares, on average at most; a million take about half a GB of memory.
LINES_PER_PARTITION = 1_000_000
#: Fewer lines than these are not worth a partition of their own.
LEAST_LINES = 50_000

# Reasons a distinct raw line is rejected, in the order they are tested.
QUARANTINE_REASONS = ["null_quantity", "null_price", "zero_quantity", "negative_price"]


def quarantine_rules() -> list[tuple[str, Column]]:
    """(reason, condition) pairs in the order they are tested."""
    return [
        ("null_quantity", F.col("quantity").isNull()),
        ("null_price", F.col("price").isNull()),
        ("zero_quantity", F.col("quantity") == 0),
        ("negative_price", F.col("price") < 0),
    ]


def read_retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines with the declared schema."""
    return read_table(spark, folder, "retail_lines", schemas.RETAIL_LINE)


def read_retail_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines from the CSV export with its eight headers, in their order.

    The values are read with the declared types, a large file by many tasks.
    """
    return csv_scan_split(spark, path, schemas.RETAIL_LINE)


def is_valid_line() -> Column:
    """Quantity and price present, quantity not zero, price not negative."""
    return (
        F.col("quantity").isNotNull()
        & F.col("price").isNotNull()
        & (F.col("quantity") != 0)
        & (F.col("price") >= 0)
    )


def clean_columns() -> list[Column]:
    """The columns of a clean line, from those of a raw one."""
    return [
        F.col("invoice").alias("invoice_id"),
        F.col("stock_code").alias("product_id"),
        F.col("description").alias("product_name"),
        F.col("quantity"),
        parse_timestamp("invoice_date").alias("invoice_date"),
        F.col("price").alias("unit_price"),
        normalize_id("customer_id", UNKNOWN_CUSTOMER).alias("customer_id"),
        F.col("country"),
        line_total("quantity", "price").alias("total_amount"),
    ]


def lines_by_invoice(raw: DataFrame) -> DataFrame:
    """Raw lines with those of one invoice in one partition, ready to be compared.

    Few lines repeat, so comparing them where they are read would hold nearly
    every line of a file in memory and shuffle it all the same. Lines of one
    invoice stay together, which also keeps the shuffled data small. The lines
    are counted first, so that more of them make more partitions, not larger ones.
    """
    lines = raw.select(*schemas.RETAIL_COLUMNS)
    parts = -(-raw.count() // LINES_PER_PARTITION)
    if parts <= int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return lines.repartition("invoice")
    return lines.repartition(parts, "invoice")


def lines_by_country(raw: DataFrame) -> DataFrame:
    """Raw lines and their partition ``part``, with equal lines in one partition and few countries in each.

    Countries follow each other over the partitions, each with as many as its
    lines fill, and its invoices are spread over those. So lines can be compared
    and later written by country without another shuffle.
    """
    spark = raw.sparkSession
    # One row per country, each a partition of the published table, reaches the driver.
    counts = raw.groupBy("country").count().collect()
    total = sum(r["count"] for r in counts)
    share = -(-total // int(spark.conf.get("spark.sql.shuffle.partitions")))
    size = min(LINES_PER_PARTITION, max(share, LEAST_LINES))
    ends = list(accumulate(r["count"] for r in counts))
    places = [(r["country"], end - r["count"], r["count"]) for r, end in zip(counts, ends)]
    places = spark.createDataFrame(places, "_country string, _first long, _lines long")
    place = F.col("_first") + F.floor(F.col("_lines") * (F.pmod(F.xxhash64("invoice"), F.lit(1 << 20)) / (1 << 20)))
    part = F.coalesce(F.floor(place / size), F.lit(0)).cast("int").alias("part")
    placed = raw.join(F.broadcast(places), F.col("country").eqNullSafe(F.col("_country")), "left")
    return placed.select(*schemas.RETAIL_COLUMNS, part).repartitionById(max(1, -(-total // size)), "part")


def clean_distinct_lines(distinct_raw: DataFrame) -> DataFrame:
    """Clean lines from raw lines that are already distinct."""
    return distinct_raw.where(is_valid_line()).select(*clean_columns())


def clean_retail(raw: DataFrame) -> DataFrame:
    """Clean invoice lines from raw lines (the full cleaning step).

    The validity filter refers only to raw columns, so Catalyst evaluates it
    below the deduplication and pushes it into the scan.
    """
    return clean_distinct_lines(lines_by_invoice(raw).distinct())


def rejection() -> Column:
    """The first rule that a raw line fails; NULL for a valid one."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in quarantine_rules()])


def quarantine_distinct_lines(distinct_raw: DataFrame) -> DataFrame:
    """Distinct raw lines cleaning rejects, with the first rule each fails."""
    return distinct_raw.where(~F.coalesce(is_valid_line(), F.lit(False))).select(
        *schemas.RETAIL_COLUMNS, rejection().alias("reason")
    )


def retail_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected distinct raw lines with their reason."""
    return quarantine_distinct_lines(lines_by_invoice(raw).distinct())


def retail_quality_report(raw: DataFrame) -> DataFrame:
    """Counts of dirty-data conditions over raw lines, one row per condition.

    Raw lines are grouped by all eight columns once; every condition is a
    function of the row, so each count is a sum over groups weighted by the
    group size, and repeats are the group sizes minus one.
    """
    groups = lines_by_invoice(raw).groupBy(*schemas.RETAIL_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    bad_date = F.col("invoice_date").isNull() | parse_timestamp("invoice_date").isNull()
    conditions = [
        ("null_quantity", F.col("quantity").isNull()),
        ("zero_quantity", F.col("quantity") == 0),
        ("null_price", F.col("price").isNull()),
        ("zero_price", F.col("price") == 0),
        ("negative_price", F.col("price") < 0),
        ("null_customer", F.col("customer_id").isNull()),
        ("null_description", F.col("description").isNull()),
        ("null_country", F.col("country").isNull()),
        ("bad_date", bad_date),
        ("cancellation", starts_with_c("invoice")),
    ]
    aggs = [F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_row")]
    aggs += [
        F.coalesce(F.sum(F.when(F.coalesce(c, F.lit(False)), F.col("n"))), F.lit(0)).cast("bigint").alias(name)
        for name, c in conditions
    ]
    names = ["repeated_row"] + [n for n, _ in conditions]
    wide = groups.agg(*aggs)
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("condition"), F.col(n).alias("rows")) for n in names])).alias("r")
    ).select("r.condition", "r.rows")


def inconsistent_invoices(raw: DataFrame) -> DataFrame:
    """Invoices whose raw lines disagree on customer, country or invoice time.

    Lines of one invoice should share them; NULL and unparseable values are
    not counted as a disagreement.
    """
    return (
        raw.groupBy("invoice")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("country").alias("countries"),
            F.countDistinct(parse_timestamp("invoice_date")).alias("times"),
        )
        .where((F.col("customers") > 1) | (F.col("countries") > 1) | (F.col("times") > 1))
    )


def top_countries(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most clean lines (ties: country ascending, NULL first)."""
    counts = clean.groupBy("country").agg(F.count(F.lit(1)).alias("transaction_count"))
    return top_k(counts, k, F.col("transaction_count").desc(), F.col("country").asc_nulls_first())


def top_customers(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known customers with the highest net spending, returns included."""
    spend = (
        clean.where(F.col("customer_id") != UNKNOWN_CUSTOMER)
        .groupBy("customer_id")
        .agg(F.sum(cents("total_amount")).alias("c"))
        .select("customer_id", from_cents("c").alias("total_spending"))
    )
    return top_k(spend, k, F.col("total_spending").desc(), F.col("customer_id").asc_nulls_first())


def country_last(df: DataFrame) -> DataFrame:
    """Move ``country`` to the end, the layout of the published table."""
    return df.select(*[c for c in df.columns if c != "country"], "country")


@dataclass
class RetailRun:
    """What one run of the retail job produced."""

    table: str
    staging: str
    export: str
    quarantine: str
    counts: dict = field(default_factory=dict)

    def audit(self, spark: SparkSession) -> DataFrame:
        rows = [(s, self.counts[s]) for s in ("raw", "distinct", "clean", "published")]
        return spark.createDataFrame(rows, "stage string, rows bigint")


def retail_job(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    staging: str,
    export: str | None = None,
    database_location: str | None = None,
) -> RetailRun:
    """Run the retail job.

    The raw lines are read and deduplicated once. One write then stages the
    clean lines and, in a partition of their own, the rejected ones. The
    quarantine, the CSV export and the published table are written from there
    by concurrent jobs, and every count is taken while rows are written.
    """
    export = export or f"{staging}/export_csv"
    obs_raw, obs_distinct, obs_published = (Observation(n) for n in ("raw", "distinct", "published"))
    rows = F.count(F.lit(1)).alias("rows")
    distinct = lines_by_country(raw).observe(obs_raw, rows).distinct()
    valid = F.coalesce(is_valid_line(), F.lit(False))
    rejected = F.when(~valid, F.struct(*schemas.RETAIL_COLUMNS, rejection().alias("reason")))
    lines = distinct.select(*clean_columns(), rejected.alias("rejected"), valid.alias("valid"))
    lines = lines.observe(obs_distinct, rows, F.count_if("valid").alias("valid"))
    lines.write.mode("overwrite").partitionBy("valid").parquet(f"{staging}/lines")
    staged = spark.read.schema(lines.schema).parquet(f"{staging}/lines")
    clean = staged.where("valid").select(*CLEAN_COLUMNS)
    quarantine_path = f"{staging}/quarantine"
    if "." in table:
        ensure_database(spark, table.split(".")[0], database_location)
    with small_reads(spark):
        run_concurrently(
            lambda: staged.where("not valid").select("rejected.*").write.mode("overwrite").parquet(quarantine_path),
            lambda: csv_export(clean, export),
            lambda: publish_partitioned(country_last(clean).observe(obs_published, rows), table, "country", rebalance=False),
        )
    counts = {
        "raw": observed(obs_raw).get("rows", 0),
        "distinct": observed(obs_distinct).get("rows", 0),
        "clean": observed(obs_distinct).get("valid", 0),
        "published": observed(obs_published).get("rows", 0),
    }
    return RetailRun(table=table, staging=staging, export=export, quarantine=quarantine_path, counts=counts)


RETAIL_TABLE = "retail.invoice_lines"


def _run_job(spark: SparkSession, folder: str, table: str) -> RetailRun:
    db = table.split(".")[0]
    return retail_job(
        spark,
        read_retail_lines(spark, folder),
        table=table,
        staging=run_folder(spark, "retail"),
        database_location=warehouse_location(spark, db),
    )


def run_clean_retail(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines of the raw invoice lines in ``folder``."""
    return clean_retail(read_retail_lines(spark, folder))


def run_retail_publish(spark: SparkSession, folder: str, table: str = RETAIL_TABLE) -> DataFrame:
    """Run the retail job and return the published table."""
    run = _run_job(spark, folder, table)
    return spark.table(quote(run.table))


def run_retail_row_audit(spark: SparkSession, folder: str, table: str = RETAIL_TABLE) -> DataFrame:
    """Run the retail job and return its row counts per stage."""
    return _run_job(spark, folder, table).audit(spark)


def run_retail_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the rejected distinct raw lines of ``folder`` with their reasons; returns what was written."""
    return parquet_stage(retail_quarantine(read_retail_lines(spark, folder)), f"{run_folder(spark, 'retail')}/quarantine")


def run_retail_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty-data condition counts of the raw lines in ``folder``."""
    return retail_quality_report(read_retail_lines(spark, folder))


def run_inconsistent_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices of ``folder`` whose lines disagree on customer, country or time."""
    return inconsistent_invoices(read_retail_lines(spark, folder))


def run_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten countries by clean lines."""
    return top_countries(run_clean_retail(spark, folder))


def run_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten known customers by net spending."""
    return top_customers(run_clean_retail(spark, folder))




# DuckDB statements of what the retail queries return, over a view named
# retail_lines. Rounding goes through the shortest decimal text, as Spark's does.

DISTINCT_LINES_SQL = """
SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM retail_lines
"""

CLEAN_LINES_SQL = f"""
SELECT invoice AS invoice_id, stock_code AS product_id, description AS product_name, quantity,
       try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_date, price AS unit_price,
       CASE WHEN customer_id IS NULL THEN 'UNKNOWN'
            WHEN customer_id = floor(customer_id) THEN CAST(CAST(customer_id AS HUGEINT) AS VARCHAR)
            ELSE CAST(customer_id AS VARCHAR) END AS customer_id,
       country,
       round(CAST(CAST(quantity * price AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE AS total_amount
FROM ({DISTINCT_LINES_SQL}) d
WHERE quantity IS NOT NULL AND price IS NOT NULL AND quantity <> 0 AND price >= 0
"""

QUARANTINE_SQL = f"""
SELECT *, CASE WHEN quantity IS NULL THEN 'null_quantity' WHEN price IS NULL THEN 'null_price'
               WHEN quantity = 0 THEN 'zero_quantity' ELSE 'negative_price' END AS reason
FROM ({DISTINCT_LINES_SQL}) d
WHERE quantity IS NULL OR price IS NULL OR quantity = 0 OR price < 0
"""

QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT
    (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_lines)))::BIGINT AS repeated_row,
    count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
    count(*) FILTER (WHERE quantity = 0) AS zero_quantity,
    count(*) FILTER (WHERE price IS NULL) AS null_price,
    count(*) FILTER (WHERE price = 0) AS zero_price,
    count(*) FILTER (WHERE price < 0) AS negative_price,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
    count(*) FILTER (WHERE description IS NULL) AS null_description,
    count(*) FILTER (WHERE country IS NULL) AS null_country,
    count(*) FILTER (WHERE try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') IS NULL) AS bad_date,
    count(*) FILTER (WHERE starts_with(invoice, 'C')) AS cancellation
  FROM retail_lines
)
UNPIVOT c ON repeated_row, null_quantity, zero_quantity, null_price, zero_price, negative_price,
  null_customer, null_description, null_country, bad_date, cancellation INTO NAME condition VALUE rows
"""

ROW_AUDIT_SQL = f"""
SELECT 'raw' AS stage, count(*) AS rows FROM retail_lines
UNION ALL SELECT 'distinct', count(*) FROM ({DISTINCT_LINES_SQL})
UNION ALL SELECT 'clean', count(*) FROM ({CLEAN_LINES_SQL})
UNION ALL SELECT 'published', count(*) FROM ({CLEAN_LINES_SQL})
"""

TOP_COUNTRIES_SQL = f"""
SELECT country, count(*) AS transaction_count FROM ({CLEAN_LINES_SQL})
GROUP BY country ORDER BY transaction_count DESC, country ASC NULLS FIRST LIMIT 10
"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, round(sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 12))), 2)::DOUBLE AS total_spending
FROM ({CLEAN_LINES_SQL}) WHERE customer_id <> 'UNKNOWN'
GROUP BY customer_id ORDER BY total_spending DESC, customer_id LIMIT 10
"""

PUBLISHED_LINES_SQL = f"""
SELECT invoice_id, product_id, product_name, quantity, invoice_date, unit_price, customer_id, total_amount, country
FROM ({CLEAN_LINES_SQL})
"""

INCONSISTENT_INVOICES_SQL = """
SELECT invoice, count(*) AS lines, count(DISTINCT customer_id) AS customers, count(DISTINCT country) AS countries,
       count(DISTINCT try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS times
FROM retail_lines GROUP BY invoice
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT country) > 1
    OR count(DISTINCT try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) > 1
"""
