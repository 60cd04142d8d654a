"""Reports over clean invoice lines.

Every report takes the clean lines (``clean_retail``) and returns a small
table. Money is summed in whole cents: line totals are already rounded to
cents, so the sums are exact and stay 64-bit aggregates that combine
map-side. Per-group top-k uses a two-stage cut so a dominant country never
sorts all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.functions.columns import cents, from_cents, safe_ratio, starts_with_c
from lakecurate.operators.asof import latest_earlier_match
from lakecurate.operators.ranking import rank_steps, step_score
from lakecurate.operators.relational import scalar, top_k_per_group
from lakecurate.plans.retail import UNKNOWN_CUSTOMER, read_retail_lines, run_clean_retail
from lakecurate.session import run_concurrently, run_folder, work_root
from lakecurate.sinks.files import parquet_stage

# Rows per bucket when ranking customers over the whole table.
RANK_BUCKET_ROWS = 50_000

# Invoice size buckets: (label, smallest line count, largest line count or None).
INVOICE_SIZE_BUCKETS = [
    ("1", 1, 1),
    ("2-5", 2, 5),
    ("6-10", 6, 10),
    ("11-20", 11, 20),
    ("21-50", 21, 50),
    ("51-100", 51, 100),
    ("101+", 101, None),
]


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("customer_id") != UNKNOWN_CUSTOMER)


def _purchases(df: DataFrame) -> DataFrame:
    return df.where(~starts_with_c("invoice_id"))


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("invoice_date").isNotNull())


def invoice_totals(clean: DataFrame) -> DataFrame:
    """One summary row per invoice."""
    return clean.groupBy("invoice_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        F.min("invoice_date").alias("invoice_time"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("items"),
        from_cents(F.sum(cents("total_amount"))).alias("total"),
    ).withColumn("is_cancellation", starts_with_c("invoice_id"))


def country_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Net revenue, invoices, known customers and return lines per country and month."""
    lines = _dated(clean).withColumn("month", F.trunc(F.to_date("invoice_date"), "month"))
    return lines.groupBy("country", "month").agg(
        from_cents(F.sum(cents("total_amount"))).alias("revenue"),
        F.countDistinct("invoice_id").alias("invoices"),
        F.countDistinct(F.when(F.col("customer_id") != UNKNOWN_CUSTOMER, F.col("customer_id"))).alias("customers"),
        F.count_if(F.col("quantity") < 0).alias("return_lines"),
    )


def daily_revenue_rolling(clean: DataFrame, days: int = 7) -> DataFrame:
    """Revenue and lines per day with a trailing ``days``-day revenue sum.

    The per-day table has one row per calendar day, so the trailing window
    over it is bounded by the time span, not by the data volume.
    """
    daily = (
        _dated(clean)
        .groupBy(F.to_date("invoice_date").alias("day"))
        .agg(F.sum(cents("total_amount")).alias("c"), F.count(F.lit(1)).alias("lines"))
        .withColumn("__d", F.unix_date("day"))
    )
    w = Window.orderBy("__d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "day",
        from_cents("c").alias("revenue"),
        "lines",
        from_cents(F.sum("c").over(w)).alias("rolling_7d_revenue"),
    )


def top_products_by_country(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most units sold per country."""
    units = (
        clean.where(F.col("quantity") > 0)
        .groupBy("country", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    ranked = top_k_per_group(
        units, ["country"], k, [F.col("units").desc(), F.col("product_id").asc_nulls_first()], salt=F.col("product_id")
    )
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "product_id", "units")


def top_customers_by_country(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` known customers with the highest net spending per country."""
    spend = (
        _known(clean)
        .groupBy("country", "customer_id")
        .agg(F.sum(cents("total_amount")).alias("c"))
    )
    ranked = top_k_per_group(
        spend, ["country"], k, [F.col("c").desc(), F.col("customer_id").asc_nulls_first()], salt=F.col("customer_id")
    )
    return ranked.select(
        "country", F.col("rank").cast("int").alias("rank"), "customer_id", from_cents("c").alias("spending")
    )


def product_return_rates(clean: DataFrame) -> DataFrame:
    """Units sold, units returned and their ratio per product."""
    q = F.col("quantity")
    per = clean.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("units_returned"),
    )
    return per.withColumn("return_rate", safe_ratio("units_returned", "units_sold"))


def weekday_hour_sales(clean: DataFrame) -> DataFrame:
    """Lines and net revenue by ISO weekday (1 = Monday) and hour."""
    return _dated(clean).groupBy(
        (F.weekday("invoice_date") + 1).cast("int").alias("weekday"),
        F.hour("invoice_date").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("lines"), from_cents(F.sum(cents("total_amount"))).alias("revenue"))


def price_change_events(clean: DataFrame) -> DataFrame:
    """Days on which a product's lowest selling price differs from its previous selling day."""
    daily = (
        _dated(clean)
        .where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
        .groupBy("product_id", F.to_date("invoice_date").alias("day"))
        .agg(F.min("unit_price").alias("price"))
    )
    w = Window.partitionBy("product_id").orderBy("day")
    return (
        daily.withColumn("previous_price", F.lag("price").over(w))
        .where(F.col("previous_price").isNotNull() & (F.col("previous_price") != F.col("price")))
        .select("product_id", "day", "previous_price", "price")
    )


def repeat_customer_rate(clean: DataFrame) -> DataFrame:
    """Share of known customers per country with at least two purchase invoices."""
    per_customer = (
        _purchases(_known(clean))
        .groupBy("country", "customer_id", "invoice_id")
        .agg(F.count(F.lit(1)).alias("__l"))
        .groupBy("country", "customer_id")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    return per_customer.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("invoices") >= 2).alias("repeat_customers"),
    ).withColumn("repeat_rate", safe_ratio("repeat_customers", "customers"))


def invoice_size_histogram(clean: DataFrame) -> DataFrame:
    """Purchase invoices by number of clean lines, in fixed buckets."""
    sizes = _purchases(clean).groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n"))
    label = None
    for name, lo, hi in INVOICE_SIZE_BUCKETS:
        cond = F.col("n") >= lo if hi is None else F.col("n").between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return sizes.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("invoices"))


def country_revenue_share(clean: DataFrame) -> DataFrame:
    """Each country's share of net revenue and the cumulative share by revenue rank.

    After the per-country aggregation there is one row per country, a bounded
    domain, so ordering them in one window is cheap.
    """
    per = clean.groupBy("country").agg(F.sum(cents("total_amount")).alias("c"))
    order = Window.orderBy(F.col("c").desc(), F.col("country").asc_nulls_first())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return (
        per.withColumn("share", safe_ratio(F.col("c"), F.sum("c").over(everything)))
        .withColumn("position", F.row_number().over(order).cast("int"))
        .withColumn("cumulative_share", F.sum("share").over(running))
        .select("country", from_cents("c").alias("revenue"), "share", "position", "cumulative_share")
    )


def approx_customer_counts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct known customers per country and month."""
    return (
        _known(_dated(clean))
        .groupBy("country", F.trunc(F.to_date("invoice_date"), "month").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))
    )


def approx_invoice_value_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of purchase invoice totals per country.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with a
    rank error of at most n / ``accuracy``.
    """
    totals = invoice_totals(clean).where(~F.col("is_cancellation"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy("country").agg(q.alias("q")).select(
        "country", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_products(clean: DataFrame, share: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of clean lines, with their line counts.

    Counts per product combine map-side, so the shuffle carries one row per
    product and task; the counts reported are exact, which is within any
    one-sided error a sketch would be allowed. The per-product counts are
    checkpointed and one small job sums them for the total.
    """
    per = clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate")).checkpoint()
    # The total is the sum of the per-product counts: no second pass over the lines.
    total = scalar(per, F.sum("lines_estimate")) or 0
    return per.where(F.col("lines_estimate") >= F.lit(share * float(total)))


def cancellation_matching(clean: DataFrame) -> DataFrame:
    """Each known customer's return line with that customer's latest earlier purchase of the product."""
    dated = _dated(clean)
    returns = _known(dated).where(F.col("quantity") < 0).select(
        F.col("invoice_id").alias("return_invoice"),
        "product_id",
        "customer_id",
        F.col("invoice_date").alias("return_date"),
        F.col("quantity").alias("return_quantity"),
    )
    # Only known customers' purchases can match a return; UNKNOWN would be a hot key.
    purchases = _known(dated).where(F.col("quantity") > 0).select(
        "customer_id", "product_id", "invoice_date", F.col("invoice_id").alias("purchase_invoice"),
        F.col("invoice_date").alias("purchase_date"),
    )
    matched = latest_earlier_match(
        returns.withColumn("invoice_date", F.col("return_date")),
        purchases,
        keys=["customer_id", "product_id"],
        time_col="invoice_date",
        tiebreak="purchase_invoice",
        carry=["purchase_invoice", "purchase_date"],
        period="month",
    )
    return matched.select(
        "return_invoice", "product_id", "customer_id", "return_date", "return_quantity",
        F.col("match_purchase_invoice").alias("purchase_invoice"),
        F.col("match_purchase_date").alias("purchase_date"),
    )


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per known customer with 1-to-5 scores.

    Scores come from exact global ranks computed without a single-partition
    window (see ``lakecurate.operators.ranking``). The per-customer table is
    checkpointed; small jobs then read the latest time, the customer count
    and each ranking's bucket bounds.
    """
    lines = _known(_dated(clean))
    per = lines.groupBy("customer_id").agg(
        F.unix_micros(F.max("invoice_date")).alias("last"),
        F.countDistinct(F.when(~starts_with_c("invoice_id"), F.col("invoice_id"))).alias("frequency"),
        F.sum(cents("total_amount")).alias("c"),
    )
    # One row per customer, reused by three rankings: compute it once.
    per = per.checkpoint()
    # The latest instant and the customer count reach the driver as two numbers.
    stats = per.agg(F.max("last").alias("latest"), F.count(F.lit(1)).alias("n")).first()
    latest, n = stats["latest"], stats["n"]
    per = per.select(
        "customer_id",
        F.floor((F.lit(latest) - F.col("last")) / F.lit(86_400_000_000)).cast("int").alias("recency_days"),
        "frequency",
        "c",
    )
    # About RANK_BUCKET_ROWS customers per range of sorted values.
    ranges = n // RANK_BUCKET_ROWS + 1
    # The three rankings are independent: run them as concurrent jobs.
    recency, frequency, monetary = run_concurrently(
        lambda: rank_steps(per, "recency_days", n, 5, ascending=False, ranges=ranges),
        lambda: rank_steps(per, "frequency", n, 5, ranges=ranges),
        lambda: rank_steps(per, "c", n, 5, ranges=ranges),
    )
    return per.select(
        "customer_id",
        "recency_days",
        "frequency",
        from_cents("c").alias("monetary"),
        step_score(F.col("recency_days"), recency, ascending=False).alias("r_score"),
        step_score(F.col("frequency"), frequency).alias("f_score"),
        step_score(F.col("c"), monetary).alias("m_score"),
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Monthly retention of known customers by month of first purchase.

    Lines are first reduced to distinct (customer, month) pairs, so a
    wholesale account with a large share of lines contributes at most one row
    per month to every later step.
    """
    active = (
        _known(_dated(clean))
        .where(F.col("quantity") > 0)
        .select("customer_id", F.trunc(F.to_date("invoice_date"), "month").alias("month"))
        .distinct()
    )
    per_customer = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort", F.min("month").over(per_customer)).withColumn(
        "months_since", F.months_between("month", "cohort").cast("int")
    )
    counts = with_cohort.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    per_cohort = Window.partitionBy("cohort")
    return counts.withColumn(
        "cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(per_cohort)
    ).withColumn("retention", safe_ratio("active_customers", "cohort_size")).select(
        "cohort", "months_since", "active_customers", "cohort_size", "retention"
    )


def stock_code_descriptions(raw: DataFrame) -> DataFrame:
    """One canonical description per stock code, its variant count and line count.

    Raw lines are first counted per (stock code, description); the canonical
    description is the most frequent trimmed text (ties: smallest), found with
    a ``min_by`` aggregate that combines map-side.
    """
    per_desc = raw.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    trimmed = (
        per_desc.where(F.col("description").isNotNull())
        .groupBy("stock_code", F.trim("description").alias("t"))
        .agg(F.sum("n").alias("n"))
    )
    best = trimmed.groupBy("stock_code").agg(
        F.min_by("t", F.struct((-F.col("n")).alias("neg"), F.col("t").alias("t"))).alias("description")
    )
    stats = per_desc.groupBy("stock_code").agg(
        F.count("description").alias("variants"), F.sum("n").cast("bigint").alias("lines")
    )
    return stats.join(best, "stock_code", "left").select("stock_code", "description", "variants", "lines")


def run_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_totals(run_clean_retail(spark, folder))


def run_country_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return country_monthly_revenue(run_clean_retail(spark, folder))


def run_daily_revenue_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue_rolling(run_clean_retail(spark, folder))


def run_top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_country(run_clean_retail(spark, folder))


def run_top_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers_by_country(run_clean_retail(spark, folder))


def run_product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return product_return_rates(run_clean_retail(spark, folder))


def run_weekday_hour_sales(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_hour_sales(run_clean_retail(spark, folder))


def run_price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return price_change_events(run_clean_retail(spark, folder))


def run_repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_customer_rate(run_clean_retail(spark, folder))


def run_invoice_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_size_histogram(run_clean_retail(spark, folder))


def run_country_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return country_revenue_share(run_clean_retail(spark, folder))


def run_approx_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx_customer_counts(run_clean_retail(spark, folder))


def run_approx_invoice_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_invoice_value_quantiles(run_clean_retail(spark, folder))


def run_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return heavy_hitter_products(run_clean_retail(spark, folder))


def run_cancellation_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines of ``folder`` with the purchases they undo; the clean lines are read and deduplicated once."""
    columns = ["invoice_id", "product_id", "customer_id", "invoice_date", "quantity"]
    lines = _known(_dated(run_clean_retail(spark, folder))).select(*columns)
    return cancellation_matching(parquet_stage(lines, f"{run_folder(spark, 'cancellation_matching')}/lines"))


def run_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return customer_rfm(run_clean_retail(spark, folder))


def run_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(run_clean_retail(spark, folder))


def run_stock_code_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return stock_code_descriptions(read_retail_lines(spark, folder))


# DuckDB statements of what the reports return, over a view named retail_lines.

from lakecurate.plans.retail import CLEAN_LINES_SQL

_MONEY = "round(sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 12))), 2)::DOUBLE"

INVOICE_TOTALS_SQL = f"""
SELECT invoice_id, min(customer_id) AS customer_id, min(country) AS country, min(invoice_date) AS invoice_time,
       count(*) AS lines, sum(quantity)::BIGINT AS items, {_MONEY} AS total,
       starts_with(invoice_id, 'C') AS is_cancellation
FROM ({CLEAN_LINES_SQL}) GROUP BY invoice_id
"""

COUNTRY_MONTHLY_REVENUE_SQL = f"""
SELECT country, date_trunc('month', invoice_date)::DATE AS month, {_MONEY} AS revenue,
       count(DISTINCT invoice_id) AS invoices,
       count(DISTINCT customer_id) FILTER (WHERE customer_id <> 'UNKNOWN') AS customers,
       count(*) FILTER (WHERE quantity < 0) AS return_lines
FROM ({CLEAN_LINES_SQL}) WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

DAILY_REVENUE_ROLLING_SQL = f"""
WITH d AS (
  SELECT invoice_date::DATE AS day, sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 12))) AS r,
         count(*) AS lines
  FROM ({CLEAN_LINES_SQL}) WHERE invoice_date IS NOT NULL GROUP BY 1
)
SELECT a.day, round(a.r, 2)::DOUBLE AS revenue, a.lines,
       round((SELECT sum(b.r) FROM d b WHERE b.day BETWEEN a.day - 6 AND a.day), 2)::DOUBLE AS rolling_7d_revenue
FROM d a
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = f"""
SELECT country, rank, product_id, units FROM (
  SELECT country, product_id, units,
         row_number() OVER (PARTITION BY country ORDER BY units DESC, product_id)::INTEGER AS rank
  FROM (SELECT country, product_id, sum(quantity)::BIGINT AS units FROM ({CLEAN_LINES_SQL})
        WHERE quantity > 0 GROUP BY 1, 2)
) WHERE rank <= 10
"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT country, rank, customer_id, spending FROM (
  SELECT country, customer_id, spending,
         row_number() OVER (PARTITION BY country ORDER BY spending DESC, customer_id)::INTEGER AS rank
  FROM (SELECT country, customer_id, {_MONEY} AS spending FROM ({CLEAN_LINES_SQL})
        WHERE customer_id <> 'UNKNOWN' GROUP BY 1, 2)
) WHERE rank <= 5
"""

PRODUCT_RETURN_RATES_SQL = f"""
SELECT product_id, units_sold, units_returned,
       CASE WHEN units_sold = 0 THEN NULL ELSE units_returned::DOUBLE / units_sold END AS return_rate
FROM (SELECT product_id,
             coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0)::BIGINT AS units_sold,
             coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0)::BIGINT AS units_returned
      FROM ({CLEAN_LINES_SQL}) GROUP BY product_id)
"""

WEEKDAY_HOUR_SALES_SQL = f"""
SELECT isodow(invoice_date)::INTEGER AS weekday, hour(invoice_date)::INTEGER AS hour, count(*) AS lines,
       {_MONEY} AS revenue
FROM ({CLEAN_LINES_SQL}) WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

PRICE_CHANGE_EVENTS_SQL = f"""
SELECT product_id, day, previous_price, price FROM (
  SELECT product_id, day, price, lag(price) OVER (PARTITION BY product_id ORDER BY day) AS previous_price
  FROM (SELECT product_id, invoice_date::DATE AS day, min(unit_price) AS price FROM ({CLEAN_LINES_SQL})
        WHERE quantity > 0 AND unit_price > 0 AND invoice_date IS NOT NULL GROUP BY 1, 2)
) WHERE previous_price IS NOT NULL AND previous_price <> price
"""

REPEAT_CUSTOMER_RATE_SQL = f"""
SELECT country, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_rate
FROM (SELECT country, customer_id, count(DISTINCT invoice_id) AS n FROM ({CLEAN_LINES_SQL})
      WHERE customer_id <> 'UNKNOWN' AND NOT starts_with(invoice_id, 'C') GROUP BY 1, 2)
GROUP BY country
"""

INVOICE_SIZE_HISTOGRAM_SQL = f"""
SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 10 THEN '6-10' WHEN n <= 20 THEN '11-20'
            WHEN n <= 50 THEN '21-50' WHEN n <= 100 THEN '51-100' ELSE '101+' END AS bucket,
       count(*) AS invoices
FROM (SELECT invoice_id, count(*) AS n FROM ({CLEAN_LINES_SQL}) WHERE NOT starts_with(invoice_id, 'C')
      GROUP BY invoice_id)
GROUP BY 1
"""

COUNTRY_REVENUE_SHARE_SQL = f"""
WITH c AS (SELECT country, sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 12))) AS r
           FROM ({CLEAN_LINES_SQL}) GROUP BY country),
s AS (SELECT country, r, r::DOUBLE / (SELECT sum(r) FROM c)::DOUBLE AS share FROM c)
SELECT country, round(r, 2)::DOUBLE AS revenue, share,
       row_number() OVER (ORDER BY r DESC, country ASC NULLS FIRST)::INTEGER AS position,
       sum(share) OVER (ORDER BY r DESC, country ASC NULLS FIRST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s
"""

STOCK_CODE_DESCRIPTIONS_SQL = """
WITH t AS (SELECT stock_code, trim(description) AS t, count(*) AS n FROM retail_lines
           WHERE description IS NOT NULL GROUP BY 1, 2),
best AS (SELECT stock_code, t AS description FROM (
           SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, t) AS rn FROM t) WHERE rn = 1)
SELECT s.stock_code, b.description, s.variants, s.lines
FROM (SELECT stock_code, count(DISTINCT description) AS variants, count(*) AS lines FROM retail_lines
      GROUP BY stock_code) s
LEFT JOIN best b ON s.stock_code = b.stock_code
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month FROM ({CLEAN_LINES_SQL})
           WHERE quantity > 0 AND invoice_date IS NOT NULL AND customer_id <> 'UNKNOWN'),
c AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY customer_id),
m AS (SELECT c.cohort, (date_diff('month', c.cohort, a.month))::INTEGER AS months_since, count(*) AS active_customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT m.cohort, m.months_since, m.active_customers, z.cohort_size,
       m.active_customers::DOUBLE / z.cohort_size AS retention
FROM m JOIN z USING (cohort)
"""

CUSTOMER_RFM_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_LINES_SQL}) WHERE invoice_date IS NOT NULL AND customer_id <> 'UNKNOWN'),
p AS (
  SELECT customer_id,
         (epoch_us((SELECT max(invoice_date) FROM l)) - epoch_us(max(invoice_date))) // 86400000000 AS rd,
         count(DISTINCT invoice_id) FILTER (WHERE NOT starts_with(invoice_id, 'C')) AS frequency,
         sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 12))) AS m
  FROM l GROUP BY customer_id
),
n AS (SELECT count(*) AS n FROM p)
SELECT customer_id, rd::INTEGER AS recency_days, frequency, round(m, 2)::DOUBLE AS monetary,
       (1 + floor(5 * (rank() OVER (ORDER BY rd DESC) - 1) / (SELECT n FROM n)))::INTEGER AS r_score,
       (1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / (SELECT n FROM n)))::INTEGER AS f_score,
       (1 + floor(5 * (rank() OVER (ORDER BY m ASC) - 1) / (SELECT n FROM n)))::INTEGER AS m_score
FROM p
"""

CANCELLATION_MATCHING_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_LINES_SQL}) WHERE invoice_date IS NOT NULL),
r AS (SELECT invoice_id, product_id, customer_id, invoice_date, quantity FROM l
      WHERE quantity < 0 AND customer_id <> 'UNKNOWN'),
p AS (SELECT customer_id, product_id, invoice_date, invoice_id FROM l WHERE quantity > 0)
SELECT r.invoice_id AS return_invoice, r.product_id, r.customer_id, r.invoice_date AS return_date,
       r.quantity AS return_quantity,
       (SELECT p.invoice_id FROM p WHERE p.customer_id = r.customer_id AND p.product_id = r.product_id
          AND p.invoice_date <= r.invoice_date ORDER BY p.invoice_date DESC, p.invoice_id DESC LIMIT 1)
         AS purchase_invoice,
       (SELECT p.invoice_date FROM p WHERE p.customer_id = r.customer_id AND p.product_id = r.product_id
          AND p.invoice_date <= r.invoice_date ORDER BY p.invoice_date DESC, p.invoice_id DESC LIMIT 1)
         AS purchase_date
FROM r
"""

HEAVY_HITTER_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS lines_estimate FROM ({CLEAN_LINES_SQL}) GROUP BY product_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM ({CLEAN_LINES_SQL}))
"""
