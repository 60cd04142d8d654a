"""Tables that look ahead: monthly training rows per customer, and weekly demand per product."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.operators.relational import scalar
from lakecurate.plans.customers import CURATED_ROWS_SQL, curated_from_sources, read_customers, read_engagement
from lakecurate.plans.retail import clean_retail, read_retail_lines
from lakecurate.session import run_folder
from lakecurate.sinks.files import parquet_stage


def day_of(text: Column) -> Column:
    """A date from text that is exactly ``yyyy-MM-dd``; NULL otherwise."""
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def _months_within_90_days(day: str) -> Column:
    """The month starts after ``day``, up to 90 days later."""
    first = F.add_months(F.trunc(day, "month"), 1)
    return F.filter(F.sequence(first, F.add_months(first, 3), F.expr("interval 1 month")), lambda m: m <= F.date_add(day, 90))


def customer_feature_snapshots(curated: DataFrame, engagement: DataFrame) -> DataFrame:
    """What was known of each customer before each month, and whether a high-value transaction followed in it.

    ``curated`` holds the curated customer rows. One row per customer and month
    start (column ``as_of``) after the customer's first transaction, for months
    in which anyone has one. A transaction or session counts for the few month
    starts that follow it, so no customer's days are compared with each other.
    """
    bought = curated.where("txn_id is not null").select("customer_id", "txn_amount", "is_high_value", day_of(F.substring("txn_timestamp", 1, 10)).alias("day")).where("day is not null")
    monthly = bought.groupBy("customer_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("first"), F.max("day").alias("last"), F.bool_or("is_high_value").alias("high")
    )
    months = monthly.select(F.col("month").alias("as_of")).distinct()
    latest = F.lit(scalar(months, F.max("as_of"))).cast("date")
    # Every month from that of the first transaction on, so that the counts before each can be summed up.
    starts = monthly.groupBy("customer_id").agg(F.min("month").alias("start"))
    spine = starts.select("customer_id", F.explode(F.sequence("start", latest, F.expr("interval 1 month"))).alias("month"))
    before = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = spine.join(monthly, ["customer_id", "month"], "left").select(
        "customer_id",
        F.col("month").alias("as_of"),
        F.sum("n").over(before).alias("transactions"),
        F.max("last").over(before).alias("last"),
        F.coalesce("high", F.lit(False)).alias("high_value_next"),
    )
    amounts = bought.select("customer_id", F.explode(_months_within_90_days("day")).alias("as_of"), F.col("txn_amount").try_cast("decimal(38,12)").alias("amount"))
    amounts = amounts.groupBy("customer_id", "as_of").agg(F.round(F.sum("amount"), 2).cast("double").alias("amount_90d"))
    sessions = engagement.select("customer_id", F.explode("sessions").alias("s")).select("customer_id", "s.session_id", day_of(F.col("s.date")).alias("day"))
    sessions = sessions.where("customer_id is not null and session_id is not null and day is not null")
    sessions = sessions.select("customer_id", "session_id", F.explode(_months_within_90_days("day")).alias("as_of")).distinct()
    sessions = sessions.groupBy("customer_id", "as_of").agg(F.count(F.lit(1)).alias("sessions_90d"))
    keys = ["customer_id", "as_of"]
    return (
        known.where("transactions is not null")
        .join(F.broadcast(months), "as_of", "left_semi")
        .join(amounts, keys, "left")
        .join(sessions, keys, "left")
        .select(
            *keys,
            "transactions",
            F.date_diff("as_of", "last").alias("days_since_last"),
            F.coalesce("amount_90d", F.lit(0.0)).alias("amount_90d"),
            F.coalesce("sessions_90d", F.lit(0)).alias("sessions_90d"),
            "high_value_next",
        )
    )


def run_customer_feature_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly training rows of the customers in ``folder``."""
    engagement = read_engagement(spark, folder)
    curated = curated_from_sources(read_customers(spark, folder), engagement)
    columns = ["customer_id", "txn_id", "txn_timestamp", "txn_amount", "is_high_value"]
    staged = parquet_stage(curated.select(*columns), f"{run_folder(spark, 'feature_snapshots')}/curated")
    return customer_feature_snapshots(staged, engagement)


# DuckDB statement of the training rows over views named customer_records and engagement_records.

FEATURE_SNAPSHOTS_SQL = f"""
WITH t AS (
  SELECT customer_id, txn_amount, is_high_value, try_strptime(left(txn_timestamp, 10), '%Y-%m-%d')::DATE AS day
  FROM ({CURATED_ROWS_SQL}) WHERE txn_id IS NOT NULL AND regexp_full_match(left(txn_timestamp, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
),
s AS (
  SELECT customer_id, s.session_id AS session_id, try_strptime(s.date, '%Y-%m-%d')::DATE AS day
  FROM (SELECT customer_id, unnest(sessions) AS s FROM engagement_records)
  WHERE s.session_id IS NOT NULL AND regexp_full_match(s.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
),
k AS (
  SELECT customer_id, as_of FROM (SELECT customer_id, min(day) AS first FROM t WHERE day IS NOT NULL GROUP BY 1),
       (SELECT DISTINCT date_trunc('month', day)::DATE AS as_of FROM t WHERE day IS NOT NULL) WHERE as_of > first
),
recent AS (
  SELECT k.customer_id, as_of, count(DISTINCT session_id) AS n FROM k JOIN s
    ON s.customer_id = k.customer_id AND s.day < as_of AND s.day >= as_of - 90 GROUP BY ALL
)
SELECT k.customer_id, k.as_of, count(*) FILTER (WHERE day < k.as_of) AS transactions,
       (k.as_of - max(day) FILTER (WHERE day < k.as_of))::INTEGER AS days_since_last,
       coalesce(round(sum(CAST(CAST(txn_amount AS VARCHAR) AS DECIMAL(38, 12))) FILTER (WHERE day < k.as_of AND day >= k.as_of - 90), 2), 0)::DOUBLE AS amount_90d,
       coalesce(any_value(recent.n), 0) AS sessions_90d,
       coalesce(bool_or(is_high_value) FILTER (WHERE date_trunc('month', day) = k.as_of), false) AS high_value_next
FROM k JOIN t ON t.customer_id = k.customer_id LEFT JOIN recent ON recent.customer_id = k.customer_id AND recent.as_of = k.as_of
GROUP BY k.customer_id, k.as_of
"""


#: Larger quantities are keying errors.
MOST_UNITS = 10_000
#: Weeks over which a forecast may average, and weeks that it looks ahead.
SPANS, AHEAD = (1, 2, 4, 8, 13, 26, 52), 4


def demand_forecast(clean: DataFrame) -> DataFrame:
    """Weekly units per product: a forecast for the next four weeks, tested on the last four known ones.

    ``clean`` holds clean invoice lines. The forecast is a product's mean over
    its last weeks; how many weeks is what predicted the four weeks before the
    tested ones best, over all products. Weeks start on Monday. Returns eight
    rows for each product sold before the tested weeks: ``product_id``,
    ``week_start``, ``actual_units`` (NULL from the current week on) and
    ``forecast_units``.
    """
    sold = clean.where(F.col("invoice_date").isNotNull() & F.col("quantity").between(1, MOST_UNITS))
    weekly = sold.groupBy("product_id", F.trunc("invoice_date", "week").alias("week")).agg(F.sum("quantity").alias("units"))
    current: date | None = scalar(weekly, F.max("week"))
    if current is None:
        return weekly.selectExpr("product_id", "week as week_start", "units as actual_units", "0D as forecast_units")
    tested, chosen_on = (current - timedelta(weeks=w) for w in (AHEAD, 2 * AHEAD))
    week = F.col("week")

    def units(since: date, until: date) -> Column:
        return F.coalesce(F.sum(F.when((week >= since) & (week < until), F.col("units"))), F.lit(0))

    def mean(until: date, span: int) -> Column:
        """Units a week over ``span`` weeks, or over those since the first sale if they are fewer."""
        age = F.greatest(F.lit(1), F.ceil(F.date_diff(F.lit(until), F.min("week")) / 7))
        return units(until - timedelta(weeks=span), until) / F.least(F.lit(span), age)

    def actual(since: date) -> list[Column]:
        starts = [since + timedelta(weeks=w) for w in range(AHEAD)]
        return [units(s, s + timedelta(weeks=1)) for s in starts]

    means = {day: F.array(*[mean(day, s) for s in SPANS]) for day in (chosen_on, tested, current)}
    per_product = weekly.groupBy("product_id").agg(
        F.min("week").alias("first"),
        F.array(*actual(chosen_on)).alias("chosen_on"),
        F.array(*actual(tested)).alias("tested"),
        *[m.alias(name) for m, name in zip(means.values(), ("earlier", "then", "now"))],
    )
    known = per_product.where(F.col("first") < chosen_on)
    errors = [sum((F.col("chosen_on")[w] - F.col("earlier")[i]) ** 2 for w in range(AHEAD)) for i in range(len(SPANS))]
    squares = known.agg(*[F.sum(e) for e in errors]).first()
    best = min(range(len(SPANS)), key=lambda i: squares[i] or 0.0)
    rows = [
        F.struct(
            F.lit(tested + timedelta(weeks=w)).alias("week_start"),
            (F.col("tested")[w] if w < AHEAD else F.lit(None)).cast("long").alias("actual_units"),
            F.col("then" if w < AHEAD else "now")[best].cast("double").alias("forecast_units"),
        )
        for w in range(2 * AHEAD)
    ]
    return per_product.where(F.col("first") < tested).select("product_id", F.explode(F.array(*rows)).alias("r")).select("product_id", "r.*")


def run_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly demand per product in the raw lines of ``folder``."""
    return demand_forecast(clean_retail(read_retail_lines(spark, folder)))
