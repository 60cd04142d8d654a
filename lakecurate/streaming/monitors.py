"""Windowed streaming counts that stay exact for late input.

Late rows must still count in their own window, so no watermark drops state:
the state holds one row per window and group, which grows with the time span
and the number of groups, not with the number of rows. Each micro-batch
rewrites the complete (small) result table, an idempotent overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecurate.functions.columns import cents, from_cents
from lakecurate.streaming.retail import dedup_clean_stream


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_complete_to_parquet(agg: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an aggregating stream in complete mode, overwriting ``sink`` per batch."""
    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _overwrite_sink(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def status_window_counts(responses: DataFrame) -> DataFrame:
    """Responses per hourly (UTC-aligned) window of receive time and status."""
    return responses.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("responses")
    )


def status_windows_view(counts: DataFrame) -> DataFrame:
    """Window end and the error share of each window from the stored counts."""
    per_window = Window.partitionBy("window_start")
    errors = F.sum(F.when(F.col("status") >= 400, F.col("responses")).otherwise(0)).over(per_window)
    return counts.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "status",
        "responses",
        (errors.cast("double") / F.sum("responses").over(per_window).cast("double")).alias("error_share"),
    )


def country_hour_revenue(clean: DataFrame) -> DataFrame:
    """Lines and net revenue (cents) per country and hour of invoice time."""
    dated = clean.where(F.col("invoice_date").isNotNull())
    return dated.groupBy("country", F.date_trunc("hour", "invoice_date").alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(cents("total_amount")).alias("revenue_cents")
    )


def country_hour_view(counts: DataFrame) -> DataFrame:
    """Window end and revenue in money from the stored per-hour counts."""
    return counts.select(
        "country",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "lines",
        from_cents("revenue_cents").alias("revenue"),
    )


def run_status_monitor(spark: SparkSession, responses: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Process all available responses, then return the windowed status table."""
    q = start_complete_to_parquet(status_window_counts(responses), sink, checkpoint)
    q.awaitTermination()
    return status_windows_view(spark.read.parquet(sink))


def run_country_revenue_monitor(spark: SparkSession, raw_lines: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Clean and deduplicate streaming lines, then keep hourly revenue per country."""
    q = start_complete_to_parquet(country_hour_revenue(dedup_clean_stream(raw_lines)), sink, checkpoint)
    q.awaitTermination()
    return country_hour_view(spark.read.parquet(sink))


# DuckDB statements of the final monitor tables, over views named like the raw
# tables: the streams must end equal to these batch counts.

from lakecurate.plans.retail import CLEAN_LINES_SQL

STATUS_WINDOWS_SQL = """
WITH c AS (
  SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS window_start, status, count(*) AS responses
  FROM api_responses GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, status, responses,
       (sum(CASE WHEN status >= 400 THEN responses ELSE 0 END) OVER (PARTITION BY window_start))::DOUBLE
         / sum(responses) OVER (PARTITION BY window_start) AS error_share
FROM c
"""

COUNTRY_HOUR_REVENUE_SQL = f"""
SELECT country, date_trunc('hour', invoice_date) AS window_start,
       date_trunc('hour', invoice_date) + INTERVAL 1 HOUR AS window_end, count(*) AS lines,
       round(sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 12))), 2)::DOUBLE AS revenue
FROM ({CLEAN_LINES_SQL}) WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""
